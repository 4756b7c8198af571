"""Operators on single documents, against plain versions; all texts are made up for the tests."""

import base64
import random
import re
import textwrap

import pytest
import tiktoken

from starloom.llm import decontamination, licenses, pieces, pii, quality, token_lengths, toxicity, url_lists

SCHEMA = "doc_id long, text string, score string, ids string, items string, n_chars int"
ODD_TEXTS = [None, "", " ", "\n\n", "▁ x", "é😀", "a", "a  b\n c ", "%%% ###", "word " * 3000, "x" * 5000]


def frame(spark, texts):
    """Documents with repeated rows and with columns named like those that operators add."""
    rows = [(i, t, "s", "i", "p", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:2]], SCHEMA)


def mixed_texts(parts, count, seed=1):
    pick = random.Random(seed)
    return ["".join(pick.choice(parts) for _ in range(30)) for _ in range(count)]


PII_PARTS = ["a", "b.", "@", "c", "-", "22", ".", "+", "(", " ", "4111 1111 1111 1111", "1.2.3.4", "é", "😀", "x@y.zz",
             "+1 555 123 4567", "%", "DE89370400440532013000", "300.1.1.1"]
PII_BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def confirmed(kind, match):
    digits = re.sub("[^0-9]", "", match)
    doubled = sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits)))
    return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in match.split(".")),
            "card": 16 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_matches_plain_patterns(spark):
    docs = frame(spark, [*ODD_TEXTS, *mixed_texts(PII_PARTS, 300)])
    for row in pii.find_personal_data(docs).collect():
        want = [(k, m.start(), m.end()) for k, p in PII_BASE.items() for m in re.finditer(p, row.text or "") if confirmed(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.personal_data if s.kind != "iban"] == want


def test_redaction_masks_confirmed_spans_only(spark):
    text = "write a@b.co, card 4111 1111 1111 1111 not 4111 1111 1111 1112, DE89 3704 0044 0532 0130 00"
    out = pii.redact_personal_data(frame(spark, [text, None])).orderBy("doc_id").collect()
    assert out[0].text == "write [EMAIL], card [CARD] not 4111 1111 1111 1112, [IBAN]"
    assert out[0].n_chars == len(out[0].text)
    assert out[-1].text is None


def test_pieces_equal_the_library(spark):
    model = pieces.read_model()
    library = pieces.PieceEncoder(model).library
    texts = [*ODD_TEXTS, *mixed_texts(list("ab ce\n▁.thé=-_1 "), 400), "<s> <0x41> \x00"]
    for row in pieces.encode_pieces(frame(spark, texts), model, decode=True).collect():
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids)


def plain_hits(text, items, window):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found, longest = words(text), set(), set(), 0
    for item, wanted in ((i, words(t)) for i, t in items):
        for s in range(len(wanted)):
            for at in range(len(own)):
                n = 0
                while s + n < len(wanted) and at + n < len(own) and wanted[s + n] == own[at + n]:
                    n += 1
                size = min(window, len(wanted))
                if n >= size and s + size <= len(wanted):
                    hit.update(range(at, at + size))
                    found.add(item)
                    longest = max(longest, n)
    return len(own), len(hit), found, longest


@pytest.mark.parametrize("part_bytes", [1 << 20, 40])
def test_contamination_matches_plain_search(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    items = [(1, "a b c d e f"), (2, "c d e f g"), (3, "Z"), (None, "a b c d"), (5, None), (6, ""), (7, "a a a a a a")]
    texts = [*ODD_TEXTS[:9], "x a b c d e f g y", "A, b; c d", "z", "a a a a a", *mixed_texts(["a ", "b ", "c ", "d ", "e "], 40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in decontamination.find_contamination(frame(spark, texts), benchmark, window=4).collect():
        n, hit, found, longest = plain_hits(row.text, items, 4)
        assert (row.n_words, sum(p.end - p.start for p in row.passages)) == (n, hit)
        assert set(row["items"]) == found - {None}
        assert row.longest_match == longest


def test_contamination_reports_the_longest_match(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f g h")], "item_id long, text string")
    docs = frame(spark, ["x b c d e f g y"])
    assert decontamination.find_contamination(docs, benchmark, window=3).first().longest_match == 6
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_toxicity_finds_the_offending_sentence(spark):
    clean = [f"We met {w} today. The {w} was nice." for w in "ann bob cat dan eve fay gus hal ivy joe".split()] * 5
    bad = [f"{text} You are a blargh person." for text in clean]
    docs = spark.createDataFrame(list(enumerate([*clean, *bad])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= len(clean))) for i in range(2 * len(clean))], "doc_id long, toxic int")
    weights = toxicity.fit_toxicity(docs, labels)
    rows = toxicity.score_toxicity(frame(spark, ["You are a blargh person! We met zoe today.", "We met zoe today.", *ODD_TEXTS]), weights).collect()
    assert rows[0].score > 0.7 > 0.1 > rows[1].score
    assert [s.text for s in rows[0].offending] == ["You are a blargh person"]
    assert rows[2].score == 0 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.fit_toxicity(docs, labels.limit(0)).max() == 0
    lines = "\n".join(f"{n}.5 zoe" for n in range(50_000))
    long = toxicity.score_toxicity(frame(spark, [lines, f"{lines}\nYou are a blargh person."]), weights).collect()
    assert long[0].score < 0.1 and long[1].score > 0.7


def test_many_mild_sentences_do_not_make_a_document_toxic():
    import numpy as np
    mild, bounds = np.full(100_000, -0.5), np.array([0, 0, 100_000])
    assert toxicity.document_scores(mild, bounds).tolist() == [0, pytest.approx(1 / (1 + np.exp(0.5)))]
    assert toxicity.document_scores(np.array([0.2, -0.2, -9]), np.array([0, 3]))[0] > toxicity.TOXIC


def test_quality_learns_structure(spark):
    pick = random.Random(2)
    words = ["".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(200)]
    good = [" ".join(pick.choices(words, k=60)) + "." for _ in range(80)]
    junk = [text.replace(" ", "### ") for text in good]
    docs = spark.createDataFrame(list(enumerate([*good, *junk])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 160, 2)], "doc_id long, quality int")
    machine = quality.fit_quality(docs, labels)
    held_out = quality.score_quality(docs.where("doc_id % 2 = 1"), machine).collect()
    assert all((r.score >= quality.GOOD) == (r.doc_id < 80) for r in held_out)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(frame(spark, ODD_TEXTS), machine).collect())


def test_machine_interactions_equal_the_sum_over_pairs():
    import numpy as np
    rng = np.random.default_rng(0)
    machine = quality.Machine(0.3, rng.normal(size=(6, quality.RANK + 1)))
    cell, value = np.array([0, 2, 5]), np.array([0.5, 1.0, 2.0])
    pairs = sum(machine.weights[cell[i], :-1] @ machine.weights[cell[j], :-1] * value[i] * value[j] for i in range(3) for j in range(i))
    logits, _ = quality.machine_logits(machine, np.zeros(3, int), cell, value, 1)
    assert logits[0] == pytest.approx(0.3 + machine.weights[cell, -1] @ value + pairs)


def test_length_table_answers_every_limit(spark):
    lengths = [0, 0, 3, 5, 5, 1500, 4000, None]
    known = [n for n in lengths if n is not None]
    table = token_lengths.length_table(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    assert sorted(r.n_tokens for r in table) == sorted(set(known))
    for r in table:
        assert r.documents == known.count(r.n_tokens)
        assert r.documents_from == sum(n >= r.n_tokens for n in known)
        assert r.tokens_from == sum(n for n in known if n >= r.n_tokens)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in known)
        assert r.quantile == sum(n <= r.n_tokens for n in known) / len(known)


def test_token_counts_of_odd_texts(spark):
    ranks = token_lengths.read_ranks()
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("plain", pat_str=token_lengths.PATTERN, mergeable_ranks=table, special_tokens={})
    for row in token_lengths.count_tokens(frame(spark, ODD_TEXTS), ranks).collect():
        assert row.n_tokens == len(encoding.encode_ordinary(row.text or ""))


def test_licenses_by_dice_of_word_pairs(spark):
    def pairs(text):
        words = re.findall(r"[0-9a-z]+", text.lower())
        return set(zip(words, words[1:])) or {tuple(words)}

    texts = [*ODD_TEXTS, "Intro\nreleased under the MIT license\nmore", *licenses.TEMPLATES.values()]
    for row in licenses.find_licenses(frame(spark, texts)).collect():
        want = {}
        for k, line in enumerate([x for x in re.split("[\n\r]+", row.text or "") if x], 1):
            own = pairs(line)
            score, name = max(((2 * len(own & pairs(t)) / (len(own) + len(pairs(t))), n) for n, t in licenses.TEMPLATES.items()),
                              key=lambda x: x[0])
            if score >= licenses.DICE and own != {()}:
                want[k] = (name, round(score, 9))
        assert {x.line: (x.license, round(x.score, 9)) for x in row.licenses if x.line} == want


@pytest.mark.parametrize("name", ["Apache-2.0 header", "MIT text", "ISC text", "GPL-2.0 header", "BSD text", "MPL-2.0"])
def test_licenses_wrapped_inside_a_document(spark, name):
    wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(licenses.TEMPLATES[name], 50))
    other = " ".join(f"Word {n}." for n in range(200))
    row = licenses.find_licenses(frame(spark, [f"{other}\n\n{wrapped}\n{other}"])).first()
    assert [(x.license, x.line, x.score) for x in row.licenses] == [(name, 2, 1.0)]


def test_licenses_among_other_words(spark):
    texts = ["Licensed under the MIT License.", "The tool by Ann is licensed under the MIT License, and the manual that comes "
             "with it is licensed under CC BY-SA 4.0 as of today.", "They met under the bridge of the general public."]
    rows = licenses.find_licenses(frame(spark, texts)).collect()[:3]
    assert [[x.license for x in r.licenses] for r in rows] == [["MIT short"], ["MIT short", "CC-BY-SA-4.0"], []]


def test_url_lists_apply_as_of_the_fetch_time(spark):
    changes = spark.createDataFrame([
        ("spam", "bad.com", "2024-01-10", True), ("spam", "bad.com", "2024-03-05", False), ("spam", "bad.com", "2024-05-01", True),
        ("adult", "x.bad.com", "2024-02-01", True), ("adult", None, "2024-02-01", True)],
        "list string, domain string, changed_at string, listed boolean").withColumn("changed_at", url_lists.F.to_timestamp("changed_at"))
    asked = [("http://bad.com/a", "2024-01-09", []), ("http://bad.com/a", "2024-01-10", ["spam"]), ("https://u@X.Bad.com:80/", "2024-02-02", ["adult", "spam"]),
             ("http://bad.com", "2024-03-05", []), ("http://notbad.com/", "2024-02-02", []), ("http://bad.com./?q", "2025-01-01", ["spam"]),
             (None, "2024-02-02", []), ("http://bad.com", None, []), ("no url", "2024-02-02", [])]
    captures = spark.createDataFrame([(u, t, w, w) for u, t, w in asked] * 2, "url string, fetched_at string, want array<string>, lists array<string>")
    captures = captures.withColumn("fetched_at", url_lists.F.to_timestamp("fetched_at"))
    rows = url_lists.judge_captures(captures, changes).collect()
    assert len(rows) == 2 * len(asked) and all(r.lists == r.want for r in rows)
    assert all(r.lists == [] for r in url_lists.judge_captures(captures, changes.limit(0)).collect())


def test_empty_tables(spark):
    docs = frame(spark, []).limit(0)
    assert pii.find_personal_data(docs).count() == 0
    assert pieces.encode_pieces(docs, pieces.read_model()).count() == 0
    assert licenses.find_licenses(docs).count() == 0
    assert token_lengths.length_table(token_lengths.count_tokens(docs, token_lengths.read_ranks())).count() == 0


def test_long_white_space_is_counted_like_any_other(monkeypatch):
    counter = token_lengths.TokenCounter(token_lengths.read_ranks())
    texts = mixed_texts([" ", "\n", "\t", "a", ".", "\x1c", "\u3000", "'s"], 2000)
    want = [counter.count(text) for text in texts]
    monkeypatch.setattr(token_lengths, "LONG_SPACE", re.compile(r"[^\S\x1c-\x1f]{2,}"))
    assert [counter.count(text) for text in texts] == want
    monkeypatch.undo()
    assert counter.count("a" + " " * 1_000_000 + "b") > 2


def test_many_addresses_in_one_text(spark):
    docs = spark.createDataFrame([("write to ab@cd.ef now, " * 3000,)], "text string")
    spans = pii.find_personal_data(docs).first().personal_data
    assert [(s.start, s.end) for s in spans] == [(k * 23 + 9, k * 23 + 17) for k in range(3000)]
