"""Dated URL lists applied to captures as they stood when each page was fetched.

Lists change: a site is listed, cleared and listed again. A capture is judged
by the entries that were active at its own fetch time, whatever holds today.
Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_patterns(url: Column) -> Column:
    """All patterns that can list a URL: its host, every parent domain, and each of them with the first path segment."""
    place = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    segment = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+(/[^/?#]+)", 1)
    labels = F.split(place, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    with_path = F.when(segment != "", F.transform(hosts, lambda h: F.concat(h, segment))).otherwise(F.array().cast("array<string>"))
    return F.when(place != "", F.array_distinct(F.concat(hosts, with_path)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name``, ``pattern``, ``valid_from``, ``valid_to`` of dated ``add`` and ``remove`` entries.

    An interval ends at the pattern's next entry in the same list, or never
    (null). Of entries with the same time, a removal counts last. Entries with a
    null in any of the four columns state nothing and are left out.
    """
    known = entries.select("list_name", "pattern", "changed_at", "action").dropna().distinct()
    order = Window.partitionBy("list_name", "pattern").orderBy("changed_at", "action")
    ends = known.withColumn("valid_to", F.lead("changed_at").over(order))
    return ends.where("action = 'add' and (valid_to is null or valid_to > changed_at)").select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture: ``page_id``, ``url``, ``fetched_at``, ``blocked``, ``lists`` and ``pattern``.

    ``lists`` names, in order, the lists with an entry for the URL that was
    active at ``fetched_at``; ``pattern`` is the longest such entry, the first by
    name among equals. Captures without a readable URL or a time match nothing.

    Captures meet the intervals of their own year only, by equal pattern and
    year, so a pattern's long history does not multiply the captures of a busy
    site, and the join can split that site over many tasks.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    end = captures.agg(F.max("fetched_at")).first()[0]
    end = F.lit(end).cast(captures.schema["fetched_at"].dataType)
    until = F.year(F.least(F.coalesce("valid_to", end), end))
    started = validity_intervals(entries).where(F.col("valid_from") <= end)
    intervals = started.withColumn("year", F.explode(F.sequence(F.year("valid_from"), until)))
    asked = captures.distinct().withColumn("year", F.year("fetched_at")).withColumn("pattern", F.explode(url_patterns(F.col("url"))))
    active = asked.join(intervals, ["pattern", "year"]).where("valid_from <= fetched_at and (valid_to is null or fetched_at < valid_to)")
    longest = F.min(F.struct(-F.length("pattern"), "pattern"))
    found = active.groupBy("page_id", "url", "fetched_at").agg(F.array_sort(F.collect_set("list_name")).alias("lists"), longest.alias("best"))
    found = found.toDF("page", "of", "at", "lists", "best")
    same = F.col("page_id").eqNullSafe(F.col("page")) & F.col("url").eqNullSafe(F.col("of")) & F.col("fetched_at").eqNullSafe(F.col("at"))
    return captures.join(found, same, "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.col("lists").isNotNull().alias("blocked"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
        F.col("best.pattern").alias("pattern"),
    )
