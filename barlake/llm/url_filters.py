"""Block and allow lists for URLs, applied as they stood when a page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def apply_url_lists(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Decide for every capture whether its URL was blocked when it was fetched.

    ``entries`` has ``entry``, ``action`` and ``dated``.  An entry is a host,
    which stands for its subdomains too (``example.org``), or a host and a path
    that stands for everything below it (``example.org/shop``).  From its date
    on an entry has the action ``block`` or ``allow``; any other action, or
    null, takes it off the list.  It holds until the next date of the same
    entry.  On one date, ``allow`` beats ``block`` and both beat a removal.

    Returns all rows and columns of ``captures``, plus ``filter_entry`` (the
    longest entry in force, null if none), and ``blocked``, true if its action
    is ``block``.  Case and a leading ``www.`` don't count in hosts.  Captures
    with a null or unreadable URL or a null time match nothing.
    """
    periods = _periods(entries)
    # No URL needs more keys than the longest entries on the list have parts.
    most = periods.agg(F.max(F.size(F.split(F.substring_index("entry", "/", 1), r"\."))),
                       F.max(F.size(F.split("entry", "/")))).first()
    keys = _keys(F.col("url"), most[0] or 0, (most[1] or 1) - 1)
    seen = captures.select(F.col(url_col).alias("url"), F.col(time_col).alias("time")).dropna().distinct()
    matched = (
        seen.select("url", "time", F.explode(keys).alias("entry")).join(periods, "entry")
        .where("since <= time and (until is null or time < until)")
        .groupBy("url", "time").agg(F.max(F.struct(F.length("entry"), "entry", "action")).alias("best"))
        .select(F.col("url").alias("_filter_url"), F.col("time").alias("_filter_time"), "best")
    )
    same = (captures[url_col] == matched["_filter_url"]) & (captures[time_col] == matched["_filter_time"])
    return captures.join(matched, same, "left").select(
        *(captures[c] for c in captures.columns),
        F.col("best.entry").alias("filter_entry"),
        F.coalesce(F.col("best.action") == "block", F.lit(False)).alias("blocked"),
    )


def _periods(entries: DataFrame) -> DataFrame:
    """When each entry was in force: ``entry``, ``action``, ``since``, ``until``."""
    entry = F.regexp_replace(F.trim("entry"), "/+$", "")
    host, path = F.substring_index(entry, "/", 1), F.regexp_extract(entry, "/.*", 0)
    rank = F.when(F.col("action") == "allow", 2).when(F.col("action") == "block", 1).otherwise(0)
    dated = (
        entries.where("entry is not null and dated is not null")
        .select(F.concat(_plain_host(host), path).alias("entry"), rank.alias("rank"), "dated")
        .groupBy("entry", F.col("dated").alias("since")).agg(F.max("rank").alias("rank"))
    )
    until = F.lead("since").over(Window.partitionBy("entry").orderBy("since"))
    return dated.withColumn("until", until).where("rank > 0 and entry <> ''").select(
        "entry", F.when(F.col("rank") == 2, "allow").otherwise("block").alias("action"), "since", "until")


def _plain_host(host: Column) -> Column:
    return F.regexp_replace(F.lower(host), r"^www\.|\.$", "")


def _keys(url: Column, most_labels: int, most_folders: int) -> Column:
    """Every entry that could stand for a URL."""
    host = _plain_host(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]*)", 1))
    path = F.regexp_extract(url, r"^[^:]*://[^/?#]*/([^?#\s]*)", 1)
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))
    folders = F.split(path, "/", most_folders + 1)
    paths = F.transform(
        F.sequence(F.lit(1), F.least(F.size(folders), F.lit(most_folders))),
        lambda n: F.concat_ws("/", host, F.array_join(F.slice(folders, 1, n), "/")))
    none = F.array().cast("array<string>")
    return F.array_distinct(F.concat(hosts if most_labels else none, paths if most_folders else none))
