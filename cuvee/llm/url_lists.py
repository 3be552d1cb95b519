"""URL filtering against dated lists, evaluated at the time of each fetch.

Lists change: a host is added, removed and added again.  The dated changes of an
entry become validity intervals, and every capture is joined with the entries
that were active when it was fetched.  Only built-in functions are used.

Entries name a host (which covers its subdomains) or a host with the beginning of
a path.  A capture is looked up under each of these that it could match, at the
depths that the lists have.  The join is on entry and month, so the captures of a host with a
third of all pages spread over the months, and Spark splits what is still large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _labels(host: Column) -> Column:
    return F.split(F.rtrim(F.lower(host), F.lit(".")), r"\.")


def _path_parts(path: Column) -> Column:
    return F.filter(F.split(path, "/"), lambda p: p != "")


def url_keys(url: Column, labels: Sequence[int], parts: Sequence[int]) -> Column:
    """Every entry that matches the URL: hosts of so many ``labels``, and paths of so many ``parts``.

    For ``https://a.example.org/x/y``, labels 2 and 3 and part 1 these are ``example.org``,
    ``a.example.org`` and ``a.example.org/x``.  Scheme, user, port, query and fragment
    do not count, nor do letter case in the host and empty path parts.  Without a
    host: null.
    """
    name = _labels(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]+)", 1))
    path = _path_parts(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1))
    host = F.array_join(name, ".")

    def up_to(depths: Sequence[int], most: Column) -> Column:
        return F.filter(F.array(*map(F.lit, depths)).cast("array<int>"), lambda n: n <= most)

    hosts = F.transform(up_to(labels, F.size(name)), lambda n: F.array_join(F.slice(name, F.size(name) - n + 1, n), "."))
    paths = F.transform(up_to(parts, F.size(path)), lambda n: F.concat_ws("/", host, F.slice(path, F.lit(1), n)))
    return F.when(host != "", F.concat(hosts, paths))


def _entry_parts(entry: Column) -> tuple[Column, Column]:
    """Host labels and path parts of a list entry."""
    return _labels(F.regexp_extract(F.trim(entry), "^[^/]*", 0)), _path_parts(F.regexp_extract(F.trim(entry), "/.*$", 0))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list``, ``entry``, ``since`` and ``until`` (open end: null) while an entry is listed.

    ``changes`` has ``list``, ``entry``, ``changed_at`` and ``listed`` (true: added, false:
    removed).  A change that repeats the state before it starts no new interval; of
    changes at one moment the removal comes last.  Rows with a null are ignored.
    """
    labels, parts = _entry_parts(F.col("entry"))
    entry = F.when(F.col("entry").isNotNull(), F.concat_ws("/", F.array_join(labels, "."), parts))
    known = changes.select("list", entry.alias("entry"), "changed_at", "listed").dropna()
    order = Window.partitionBy("list", "entry").orderBy("changed_at", F.desc("listed"))
    turns = known.withColumn("before", F.lag("listed").over(order))
    turns = turns.where(F.col("listed") != F.coalesce("before", F.lit(False)))
    spans = turns.withColumn("until", F.lead("changed_at").over(order)).where("listed")
    spans = spans.where(F.col("until").isNull() | (F.col("until") > F.col("changed_at")))
    return spans.select("list", "entry", F.col("changed_at").alias("since"), "until")


def _month(moment: Column) -> Column:
    return F.year(moment) * 12 + F.month(moment)


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Each capture with the list entries that were active when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``.  The result has one row per
    row of it: these columns, ``allowed`` (no active entry matches), and ``list``,
    ``entry`` and ``since`` of the most specific match, the first list by name among
    equals.  Captures without a host or a time match nothing and are allowed.
    """
    rows = captures.select("page_id", "url", "fetched_at")
    last = captures.agg(F.max("fetched_at").alias("last"))
    spans = validity_intervals(changes).join(F.broadcast(last))
    spans = spans.where(F.col("since") <= F.col("last"))
    until = F.least(F.coalesce("until", "last"), F.col("last"))
    spans = spans.select(
        "list", "entry", "since", "until", F.explode(F.sequence(_month(F.col("since")), _month(until))).alias("month")
    )
    labels, parts = _entry_parts(F.col("entry"))
    of_path = F.size(parts) > 0
    listed = changes.where(F.col("entry").isNotNull())
    depths = listed.agg(F.collect_set(F.when(~of_path, F.size(labels))), F.collect_set(F.when(of_path, F.size(parts)))).first()
    address = F.xxhash64("url", "fetched_at")
    looked_up = rows.select(
        F.col("page_id").alias("page"),
        address.alias("address"),
        "fetched_at",
        F.explode(url_keys(F.col("url"), *depths)).alias("key"),
        _month(F.col("fetched_at")).alias("month"),
    )
    active = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    hits = looked_up.join(spans, (F.col("key") == F.col("entry")) & (looked_up["month"] == spans["month"]) & active)
    # The most specific entry is the longest; its list and date decide among equals.
    best = F.min(F.struct((-F.length("entry")).alias("size"), "list", "entry", "since"))
    found = hits.groupBy("page", looked_up["address"]).agg(best.alias("hit"))
    same = F.col("page_id").eqNullSafe(F.col("page")) & (address == F.col("address"))
    joined = rows.join(found, same, "left")
    return joined.select(
        "page_id", "url", "fetched_at", F.col("hit").isNull().alias("allowed"), "hit.list", "hit.entry", "hit.since"
    )
