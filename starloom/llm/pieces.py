"""SentencePiece encoding and decoding for merge-type (BPE) models.

Merging builds pieces pair by pair; here the same result is found from left to
right instead.  An Aho-Corasick automaton finds the longest piece that matches at each
position; it is tried first, then the shorter ones it begins with.  A piece may follow another only if
merging their joined text from scratch gives just these two.  Since at most one
sequence reaches a position that way, a position from which no continuation works
is marked once in a bitfield and never tried again.

No piece joins a word to the space behind it, so each word of a block of texts is encoded
once.  All these words take their steps together, as operations on whole arrays.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.words import mix, text_blocks
from starloom.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Text that is encoded together; larger blocks look words up less often but take more memory.
BLOCK_BYTES = 2 << 20
#: Words whose ids a worker remembers; it starts anew when it has more.
REMEMBERED_WORDS = 1 << 19
#: Pairs of pieces whose fit a worker remembers, as a power of two; a newer pair takes an older one's place.
PAIR_BITS = 20
NEVER = float("-inf")
_CHARS = 0x110000


class PieceEncoder:
    """Encoder and decoder for one model, given as the bytes of its file.

    A character is a number below ``_CHARS`` and a longer piece its id above that, so that characters
    without a piece can stand among pieces; ``_CHARS`` itself, the first id, stands for the start of a word.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
                   for i in range(size)]
        ids = {self.library.id_to_piece(i): i for i in range(size) if not special[i]}
        if any(SPACE in piece.lstrip(SPACE) for piece in ids) or not special[0]:
            raise ValueError("the model has pieces that span words, or no special first piece")
        self._scores = {piece: self.library.get_score(i) for piece, i in ids.items()}
        self._bytes = np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        code = {piece: i + _CHARS if len(piece) > 1 else ord(piece) for piece, i in ids.items()}
        self._texts = {code[piece]: piece for piece in ids if len(piece) > 1} | {_CHARS: ""}

        self._automaton = ahocorasick.Automaton()
        self._ids = np.full(_CHARS + size, -1, np.int32)
        self._sizes = np.ones(_CHARS + size, np.int64)
        self._shorter = np.full(_CHARS + size, -1, np.int64)
        self._alone = np.ones(_CHARS, bool)
        for piece, i in ids.items():
            self._ids[code[piece]] = i
            if len(piece) > 1:
                self._automaton.add_word(piece, code[piece])
                self._sizes[code[piece]] = len(piece)
                self._shorter[code[piece]] = next((code[piece[:k]] for k in range(len(piece) - 1, 1, -1) if piece[:k] in ids),
                                                  ord(piece[0]))
                self._alone[[ord(c) for c in piece]] = False
        self._automaton.make_automaton()
        self._pairs = np.full(1 << PAIR_BITS, -1, np.int64)
        self._fit = np.zeros(1 << PAIR_BITS, bool)
        self._forget()

    def _forget(self) -> None:
        """Start without remembered words; word ``k`` has ``counts[k]`` of the joined ids."""
        self._words = pa.array([], pa.large_string())
        self._words_ids, self._counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _merge(self, text: str) -> list[str]:
        """Join the best-scored adjacent pair, the leftmost of equals, until none is a piece."""
        parts, score = list(text), self._scores.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > NEVER:
            k = scores.index(best)
            parts[k] += parts.pop(k + 1)
            scores.pop(k)
            if k:
                scores[k - 1] = score(parts[k - 1] + parts[k], NEVER)
            if k < len(scores):
                scores[k] = score(parts[k] + parts[k + 1], NEVER)
        return parts

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each piece next to the one before it."""
        pairs = left << 32 | right
        slots = (mix(pairs.view(np.uint64)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        fit = self._fit[slots]
        new = np.flatnonzero(self._pairs[slots] != pairs)
        if len(new):
            found, first, back = np.unique(pairs[new], return_index=True, return_inverse=True)
            own = np.empty(len(found), bool)
            for k, pair in enumerate(found.tolist()):
                parts = [self._texts.get(c) if c >= _CHARS else chr(c) for c in (pair >> 32, pair & 0xFFFFFFFF)]
                own[k] = self._merge("".join(parts)) == [part for part in parts if part]
            fit[new] = own[back]
            self._pairs[slots[new[first]]], self._fit[slots[new[first]]] = found, own
        return fit

    def _split(self, text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of words of the given sizes, which make up ``text``, and how many each word has."""
        # Each word has one place more than characters, as pieces are booked at the place where they end.
        word = np.repeat(np.arange(len(sizes)), sizes)
        goal = np.cumsum(sizes + 1) - 1
        at = goal - sizes
        longest = np.zeros(len(word) + len(sizes), np.int64)
        longest[np.arange(len(word)) + word] = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        found = np.fromiter(self._automaton.iter(text), [("end", np.int64), ("piece", np.int64)])
        start = found["end"] - self._sizes[found["piece"]] + 1
        inside = word[start] == word[found["end"]]
        longest[(start + word[start])[inside]] = found["piece"][inside]  # longer ones end later and replace the others

        reached, dead = np.full(len(longest), -1, np.int64), np.zeros(len(longest), bool)
        reached[at] = _CHARS
        firsts, piece = at, longest[at]
        while len(at):
            to = at + self._sizes[piece]
            fits = ~dead[to]
            fits[fits] = self._may_follow(reached[at[fits]], piece[fits])
            reached[to[fits]] = piece[fits]
            at = np.where(fits, to, at)
            piece = np.where(fits, longest[at], self._shorter[piece])
            going = at < goal
            at, goal, piece = at[going], goal[going], piece[going]
            # Without a shorter piece to try, a place is dead, and the piece that led there gives way to its own next one.
            stuck = np.flatnonzero(piece < 0)
            while len(stuck):
                here = at[stuck]
                last = reached[here]
                dead[here], reached[here] = True, -1
                at[stuck], piece[stuck] = here - self._sizes[last], self._shorter[last]
                stuck = stuck[piece[stuck] < 0]
        reached[firsts] = -1
        return reached[reached >= 0], np.add.reduceat(reached >= 0, firsts, dtype=np.int64)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and how many each has; characters without a piece become their bytes."""
        pieces, counts = self._split("".join(words.to_pylist()), pc.utf8_length(words).to_numpy())
        ids = self._ids[pieces]
        unknown = ids < 0
        if unknown.any():
            chars = [chr(c).encode() for c in pieces[unknown].tolist()]
            width = np.ones(len(ids), np.int64)
            width[unknown] = [len(c) for c in chars]
            counts = np.add.reduceat(width, np.cumsum(counts) - counts)
            ids = np.repeat(ids, width)
            ids[np.repeat(unknown, width)] = self._bytes[np.frombuffer(b"".join(chars), np.uint8)]
        return ids, counts

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where distinct words stand among the remembered ones, which the new of them join."""
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        places = pc.index_in(words, value_set=self._words)
        new = words.filter(places.is_null())
        places = places.fill_null(-1).to_numpy().astype(np.int64)
        if len(new):
            places[places < 0] = len(self._words) + np.arange(len(new))
            ids, counts = self._encode_words(new)
            self._words = pa.concat_arrays([self._words, new])
            self._words_ids, self._counts = np.concatenate([self._words_ids, ids]), np.concatenate([self._counts, counts])
        return places

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, without those for begin and end, and where each text's ids end, from 0."""
        texts = [self.library.normalize(text) for text in texts]
        ends = np.cumsum([0, *map(len, texts)])
        text = "".join(texts)
        if not text:
            return np.zeros(0, np.int32), np.zeros(len(ends), np.int64)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        # A word begins at each run of spaces; characters that are in no longer piece stand alone.
        space, alone = chars == ord(SPACE), self._alone[chars]
        first = space | alone
        first[1:] &= ~space[:-1] | alone[1:]
        first[1:] |= alone[:-1]
        first[ends[ends < len(chars)]] = True
        starts = np.flatnonzero(first)
        width = np.cumsum(np.concatenate([[0], 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000)]), dtype=np.int64)
        offsets = width[np.append(starts, len(chars))]
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(text.encode())])
        words = words.dictionary_encode()
        which = self._places(words.dictionary)[words.indices.to_numpy()]
        sizes = self._counts[which]
        at = np.concatenate([[0], np.cumsum(sizes)])
        shift = np.repeat((np.cumsum(self._counts) - self._counts)[which] - at[:-1], sizes)
        return self._words_ids[np.arange(at[-1]) + shift], at[np.searchsorted(starts, ends)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1) if ids else []


@lru_cache(maxsize=1)
def load_encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, built once per Python worker."""
    return PieceEncoder(model)


def read_model(folder: str | None = None) -> bytes:
    """The model file's bytes from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, decode: bool = False) -> DataFrame:
    """Add ``ids``, the piece ids of every whole text, and on request ``decoded``.

    ``decoded`` is the text that the ids stand for, so a round trip can be checked.  A
    NULL text counts as empty and has no ids.  Columns of these names are replaced.
    """
    rest = docs.drop("ids", "decoded")
    shared = rest.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(shared.value)
        for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
            ids, ends = encoder.encode([text or "" for text in block.rows.column("text").to_pylist()])
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), ids)
            columns = [*block.rows.columns, lists]
            if decode:
                columns.append(pa.array(encoder.decode(lists.to_pylist()), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = T.StructType([*rest.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    if decode:
        schema = schema.add("decoded", T.StringType())
    names = schema.names
    return rest.mapInArrow(encode, schema)


def pieces_query(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again and return counts and digests of both."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return encode_pieces(docs, read_model(), decode=True).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
