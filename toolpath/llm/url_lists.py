"""URL filtering by dated lists: what was listed when a page was fetched.

A list changes over time: an entry is added, removed, perhaps added again. Each entry's changes become
validity intervals, and an as-of join evaluates every capture against the entries that were valid at its
fetch time. An entry is a host, which covers its subdomains, or a host with the start of a path,
which covers what lies below it.

Intervals are cut at month boundaries and joined on entry and month, so that neither the long
history of an entry nor a host with very many captures meets in one task; Spark splits what is left.

Hosts are compared in lower case, paths as they are, without query or fragment. Of changes at one
time the removal counts. A change takes effect at its own time. Entries without a list, entry or time and
captures without url or time match nothing. Equal captures are one capture, repeated in the result.
Further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from toolpath.functions.joins import join_dimension
from toolpath.llm.common import stage

FAR = "9999-12-31 00:00:00"


def month(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Times in which each entry was listed: list_name, entry, valid_from, valid_until.

    ``changes`` has list_name, entry, listed (false for a removal) and changed_at.
    """
    host, path = F.lower(F.substring_index("entry", "/", 1)), F.regexp_extract("entry", "/.*$", 0)
    known = (
        changes.where("list_name is not null and entry is not null and changed_at is not null")
        .select("list_name", F.concat(host, F.rtrim(path, F.lit("/"))).alias("entry"), "listed", "changed_at")
        .groupBy("list_name", "entry", "changed_at")
        .agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
    )
    until = F.lead("changed_at").over(W.partitionBy("list_name", "entry").orderBy("changed_at"))
    return known.withColumn("valid_until", F.coalesce(until, F.lit(FAR).cast(known.schema["changed_at"].dataType))).where(
        "listed"
    ).select("list_name", "entry", F.col("changed_at").alias("valid_from"), "valid_until")


def url_entries(url: Column) -> Column:
    """Every entry that would cover a URL: its host and parent domains, and the host with each path above it."""
    bare = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    authority = F.substring_index(bare, "/", 1)
    host = F.lower(F.regexp_replace(authority, r"^.*@|:\d*$|\.$", ""))
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_replace(bare, "^[^/]*/*", ""), "/+"), lambda s: s != "")
    paths = F.when(
        F.size(steps) > 0,
        F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat_ws("/", host, F.slice(steps, F.lit(1), i))),
    ).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(parents, paths))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Per capture (page_id, url, fetched_at): whether it was listed, by which lists and most specific entry."""
    key = ["page_id", "url", "fetched_at"]
    captures = captures.select(*key)
    first, last = captures.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    intervals = validity_intervals(changes)
    if first is None:
        intervals = intervals.limit(0)
    # Only months that have captures are needed.
    begin, end = F.greatest("valid_from", F.lit(first)), F.least("valid_until", F.lit(last))
    monthly = intervals.where(begin <= end).withColumn("month", F.explode(F.sequence(month(begin), month(end))))
    asked = captures.where("url is not null and fetched_at is not null").distinct()
    asked = asked.select(*key, month(F.col("fetched_at")).alias("month"), F.explode(url_entries(F.col("url"))).alias("entry"))
    valid = join_dimension(asked, stage(monthly, "monthly-intervals"), ["entry", "month"]).where(
        "valid_from <= fetched_at and fetched_at < valid_until"
    )
    found = valid.groupBy(*key).agg(
        F.array_sort(F.collect_set("list_name")).alias("lists"),
        F.max(F.struct(F.length("entry"), "entry"))["entry"].alias("entry"),
    )
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"f.{k}")) for k in key]
    return (
        captures.alias("c")
        .join(found.alias("f"), same, "left")
        .select(
            *[f"c.{k}" for k in key],
            F.col("entry").isNotNull().alias("blocked"),
            F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
            "entry",
        )
    )
