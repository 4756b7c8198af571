"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts their score.

Everything is built from SQL functions.  A pattern's matches and the pieces of text
between them alternate, so their lengths give every match's position in one pass.
The patterns never try a place twice: a run of characters is taken whole or not at
all, which keeps the time linear on texts of any length.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.tables import table_path

#: Characters before a span in which context words count, and what one adds to the score.
CONTEXT_CHARS, CONTEXT_BONUS = 40, 0.25


class Kind(NamedTuple):
    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """The remainder that an account number's check digits are made for: 1."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    letters = F.split(turned, "(?!^)(?!$)")
    return F.aggregate(letters, F.lit(0), lambda rest, c: F.when(
        c < "A", (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "mail|contact|write|reach"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"),
         0.5, "ip|host|server|address|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda m: F.length(_digits(m)).between(16, 19) & F.call_function("luhn_check", _digits(m)),
         0.6, "card|visa|credit|debit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(8, 15), 0.5, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         lambda m: _mod_97(m) == 1, 0.7, "iban|account|bank|transfer"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
#: Matches whose spans are collected together.
CHUNK = 256
_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _pieces(text: str, kind: Kind) -> Column:
    """Each match with the text before it; the text behind the last match comes last, alone."""
    return F.zip_with(F.split(F.col(text), kind.pattern, -1), F.col(f"_{kind.name}"),
                      lambda before, match: F.struct(before.alias("before"), match.alias("match")))


def _located(text: str, kind: Kind) -> Column:
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["before"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        near = F.lower(F.right(piece["before"], F.lit(CONTEXT_CHARS))).rlike(kind.context)
        span = F.struct(F.lit(kind.name).alias("kind"), begin.alias("start"), end.alias("end"),
                        (F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)).alias("score"))
        keep = piece["match"].isNotNull() & kind.confirmed(piece["match"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span).cast(_SPANS)))
                        .otherwise(state["spans"]).alias("spans"))

    def chunk(state: Column, pieces: Column) -> Column:
        done = F.aggregate(pieces, F.struct(state["at"].alias("at"), F.array().cast(_SPANS).alias("spans")), step)
        return F.struct(done["at"].alias("at"), F.concat(state["spans"], F.array(done["spans"])).alias("spans"))

    # Adding a span copies its list, so spans are collected in short lists first.  The outer
    # array of one element only binds the pieces, which are then cut up without being found again.
    chunks = F.flatten(F.transform(F.array(_pieces(text, kind)), lambda pieces: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / CHUNK).cast("int")), lambda k: F.slice(pieces, k * CHUNK + 1, CHUNK))))
    found = F.aggregate(chunks, start, chunk, lambda state: F.flatten(state["spans"]))
    return F.when(F.size(f"_{kind.name}") > 0, found).otherwise(F.array().cast(_SPANS))


def _matches(docs: DataFrame, kinds: tuple[Kind, ...]) -> DataFrame:
    return docs.withColumns({f"_{k.name}": F.regexp_extract_all("_text", F.lit(k.pattern), F.lit(0)) for k in kinds})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data``: the confirmed spans of every text, by kind and position.

    Positions count characters, the end is exclusive, and the score lies between 0
    and 1.  Spans of one kind never overlap, those of two kinds may.  A NULL or empty
    text has no spans.  A column of this name is replaced.
    """
    rest = docs.drop("personal_data")
    found = _matches(rest.select("*", F.coalesce("text", F.lit("")).alias("_text")), KINDS)
    spans = F.concat(*(_located("_text", kind) for kind in KINDS))
    return found.select(*(found[c] for c in rest.columns), spans.alias("personal_data"))


def _masked(text: str, kind: Kind) -> Column:
    def mask(piece: Column) -> Column:
        match = piece["match"]
        return F.concat(piece["before"], F.when(match.isNull(), "").when(
            kind.confirmed(match), f"[{kind.name.upper()}]").otherwise(match))

    return F.array_join(F.transform(_pieces(text, kind), mask), "")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Put ``[EMAIL]`` and the like in place of confirmed spans, one kind after another.

    All columns stay; ``n_chars``, if there is one, becomes the new length.  NULL
    texts stay NULL.
    """
    out = docs.withColumn("_text", F.col("text"))
    for kind in KINDS:
        out = _matches(out, (kind,)).withColumn(
            "_text", F.when(F.size(f"_{kind.name}") > 0, _masked("_text", kind)).otherwise(F.col("_text")))
        out = out.drop(f"_{kind.name}")
    changed = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("_text").cast(docs.schema["n_chars"].dataType)
    return out.withColumns(changed).select(*docs.columns)


def personal_data_query(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the basic kinds and all spans."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = find_personal_data(docs)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("personal_data", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
