"""Filter web captures by the lists that were in force when they were fetched.

Lists change: a host is added, removed and added again.  Dated changes become
intervals of validity, and each capture meets the intervals of its host and parent
domains that hold its fetch time.  Intervals are cut at months, so that one busy host
with a long history is spread over many join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and a final dot; NULL if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+?)\.?(?::[0-9]*)?(?:[/?#]|$)", 1)),
                    F.lit(""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals in which a list names a domain, from its dated changes.

    ``changes`` has list, domain, changed_at and listed (boolean).  An entry holds from
    its change until the next one for the same list and domain; of changes at one
    instant, removal wins.  ``valid_to`` is exclusive, and NULL while the entry stands.
    Changes with a NULL in any column are ignored.
    """
    whole = changes.select("list", F.lower("domain").alias("domain"), "changed_at", "listed").dropna()
    state = whole.groupBy("list", "domain", "changed_at").agg(F.bool_and("listed").alias("listed"))
    later = Window.partitionBy("list", "domain").orderBy("changed_at")
    return (state.withColumn("valid_to", F.lead("changed_at").over(later)).where("listed")
            .select("list", "domain", F.col("changed_at").alias("valid_from"), "valid_to"))


def _month(time: Column | str) -> Column:
    return F.year(time) * 12 + F.month(time)


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``lists``, the sorted names of all lists that held a capture's host when it was fetched.

    ``captures`` has url and fetched_at.  A listed domain covers its subdomains.  A
    capture without a host or fetch time, or on no list, gets an empty array.  A column
    named ``lists`` is replaced; repeated captures stay repeated.
    """
    rows = captures.drop("lists").withColumn("_host", host_of(F.col("url")))
    asked = rows.where("_host is not null and fetched_at is not null").select("_host", "fetched_at").distinct()
    labels = F.split("_host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    asked = asked.select("_host", "fetched_at", F.explode(domains).alias("domain"), _month("fetched_at").alias("month"))
    end = captures.agg(F.max("fetched_at").alias("last"))
    intervals = validity_intervals(changes).join(F.broadcast(end)).where("valid_from <= last")
    months = F.sequence(_month("valid_from"), _month(F.least(F.coalesce("valid_to", "last"), "last")))
    intervals = intervals.select("list", "domain", "valid_from", "valid_to", F.explode(months).alias("month"))
    found = asked.join(intervals, ["domain", "month"]).where(
        "fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
    verdicts = found.groupBy("_host", "fetched_at").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    return rows.join(verdicts, ["_host", "fetched_at"], "left").select(
        *captures.drop("lists").columns, F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
