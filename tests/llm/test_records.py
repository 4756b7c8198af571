"""Manifests, chat logs and whitening, against plain versions; all rows are made up for the tests."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from starloom.llm import chat_events, merkle, whitening

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, position int"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[2], row[3], row[4]))


def plain_tree(leaves):
    """The root over some leaves, and the siblings of each leaf on its way there."""
    paths, owners = [[] for _ in leaves], [[k] for k in range(len(leaves))]
    while len(leaves) > 1:
        for k in range(0, len(leaves), 8):
            for j, own in enumerate(owners[k:k + 8]):
                for leaf in own:
                    paths[leaf] += leaves[k:k + 8][:j] + leaves[k:k + 8][j + 1:]
        owners = [sum(owners[k:k + 8], []) for k in range(0, len(owners), 8)]
        leaves = [digest(leaves[k:k + 8]) for k in range(0, len(leaves), 8)]
    return leaves[0], paths


def test_manifest_matches_a_plain_tree(spark):
    texts = [None, "", "é😀", "same", "same"]
    rows = [(k, "s" if k % 4 else None, "en", k, texts[k % 5], "x", 1) for k in range(4105)]
    rows += [(k, "s", lang, None, "t", None, None) for lang, n in ((None, 1), ("ab", 9), ("zz", 70)) for k in range(n)]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), DOCS)
    found = {(r.lang, r.doc_id): r for r in merkle.verify_documents(merkle.build_manifest(docs), docs).collect()}
    langs = [None, "ab", "en", "zz"]
    trees = [plain_tree([leaf_of(r) for r in rows if r[2] == lang]) for lang in langs]
    root, upper = plain_tree([sub for sub, _ in trees])
    assert len(found) == len(rows)
    for lang, (sub, paths), above in zip(langs, trees, upper, strict=True):
        for row, path in zip([r for r in rows if r[2] == lang], paths, strict=True):
            got = found[lang, row[0]]
            assert (got.leaf, got.subroot, got.root, got.proof_sha256, got.folded_root, got.verified) == (
                leaf_of(row), sub, root, digest(path + above), root, True)


def test_changed_missing_and_repeated_documents(spark):
    rows = [(k % 6, "s", "en", 1, f"text {k % 9}", None, None) for k in range(36)] + [(None, "s", "en", 1, None, None, None)] * 3
    manifest = merkle.build_manifest(spark.createDataFrame(rows, DOCS))
    assert all(r.verified for r in merkle.verify_documents(manifest, spark.createDataFrame(rows[::-1], DOCS)).collect())
    now = [(*r[:4], "changed", None, None) if r[0] == 2 else r for r in rows if r[0] != 4]
    for row in merkle.verify_documents(manifest, spark.createDataFrame([*now, (77, "s", "en", 1, "new", None, None)], DOCS)).collect():
        assert row.verified == (row.doc_id not in (2, 4))
        assert (row.folded_root is None) == (row.doc_id == 4)


def test_empty_table_has_no_root(spark):
    empty = spark.createDataFrame([], DOCS)
    manifest = merkle.build_manifest(empty)
    assert manifest.root is None and merkle.verify_documents(manifest, empty).count() == 0


def test_nodes_fill_a_tree_once():
    for levels in range(1, 6):
        places = np.concatenate([merkle.address(levels, d, np.arange(8 ** d)) for d in range(levels)])
        assert sorted(places) == list(range(merkle.tree_size(levels)))


EVENTS = "conv_id long, seq long, message long, kind string, role string, text string, events int"


def plain_fold(events):
    """Final messages of one conversation's events, applied one after the other."""
    state = {}
    for _, message, kind, role, text in sorted(set(events), key=lambda e: (e[0], e[2], e[4] or "")):
        if kind == "regenerate":
            state = {k: v for k, v in state.items() if k < message}
            continue
        old_role, old = state.get(message, (None, ""))
        state[message] = (old_role if role is None else role, old + (text or "") if kind == "delta" else text or "")
    return state


def test_events_fold_as_if_applied_in_order(spark):
    pick, rows = random.Random(5), []
    for conv in range(60):
        for seq in range(pick.choice([1, 5, 30])):
            kind = pick.choice(["message", "delta", "delta", "delta", "edit", "regenerate"])
            role = pick.choice(["user", "assistant"]) if kind == "message" else None
            rows.append((conv, seq, pick.randrange(4), kind, role, pick.choice([None, "", "a", "é b", "</turn>\n"]), 0))
    odd = [(None, 1, 1, "message", "user", "x", 0), (1, None, 1, "message", "user", "x", 0), (1, 99, 1, "typing", "user", "x", 0)]
    found = {}
    for r in chat_events.fold_events(spark.createDataFrame([*rows, *rows[:50], *odd], EVENTS)).collect():
        found.setdefault(r.conv_id, {})[r.message] = (r.role, r.text)
    for conv in range(60):
        assert found.get(conv, {}) == plain_fold([r[1:6] for r in rows if r[0] == conv])


def test_rendered_turns_read_back_exactly(spark):
    parts = ["\\", "<turn>", "</turn>", "\n", "a", " ", "<", "é", "\n</turn>\n", "assistant"]
    pick = random.Random(2)
    texts = [None, "", "\n", "\\", *("".join(pick.choices(parts, k=pick.randrange(12))) for _ in range(300))]
    roles = ["user", "assistant", None, "<turn>"]
    turns = [(k // 7, k % 7, roles[k % 4], text) for k, text in enumerate(texts)]
    rendered = chat_events.render_conversations(spark.createDataFrame(turns, "conv_id long, message long, role string, text string"))
    whole = chat_events.rendered_text(rendered.segments)
    for row in rendered.select("conv_id", chat_events.read_turns(whole).alias("turns"),
                               chat_events.learnt_texts(rendered.segments).alias("learnt")).collect():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == own
        assert row.learnt == [text for role, text in own if role == "assistant"]
    assert chat_events.render_conversations(chat_events.fold_events(spark.createDataFrame([], EVENTS))).count() == 0


def test_whitened_vectors_match_a_plain_solution(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = [(k, v.tolist(), "n") for k, v in enumerate(vectors)]
    odd = [None, [], [1.0, None] * 3, [math.nan] * 6, [math.inf] * 6]
    extra = [(1000 + k, v, "n") for k, v in enumerate(odd)] + rows[:100] + [(2000, [1.0, 2.0], "n"), (2001, [1.0, 2.0], "n")]
    found = whitening.whiten(spark.createDataFrame([*rows, *extra], "vec_id long, embedding array<float>, n string"), components=4)
    assert found.columns == ["vec_id", "embedding", "n", "deviation", "whitened", "explained", "identity_error"]
    found = found.collect()
    whole = np.unique(np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000, axis=0)
    sums, n = whole.sum(axis=0), len(whole)
    near = whole - sums / n
    values, axes = np.linalg.eigh(near.T @ near / n)
    assert len(found) == 402
    signs = None
    for row in found:
        if row.vec_id >= 2000:
            assert (row.n, row.deviation, row.whitened, row.explained) == (1, 0, [], [])
            continue
        x = np.floor(vectors[row.vec_id].astype(float) * 64).astype(np.int64) + 1_000_000
        want = ((x - sums / n) @ axes / np.sqrt(values))[::-1][:4]
        signs = np.sign(want * row.whitened) if signs is None else signs
        assert np.allclose(row.whitened, want * signs, atol=1e-9)
        assert np.allclose(row.explained, values[::-1][:4] / values.sum())
        assert row.n == n and row.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x, sums, strict=True))
        assert row.identity_error < 1e-9
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("values", [[3, 2, 1], [5, 5, 5, 5 - 1e-9, 5 - 1e-5, 1, 0, 0], [0, 0, 0], [7]])
def test_refined_eigenvectors_are_exact_to_double_precision(values):
    values = np.array(values, float)
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = (axes * values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refine_eigenvectors(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    assert np.allclose(found.astype(float), values, atol=1e-14)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15
