"""Allow and block URLs by nested host and path rules with one sorted sweep.

A host becomes a key with its labels reversed, so a rule's host and all its subdomains are
one interval of keys. Intervals nest or lie apart. Sorted together, a rule host's interval
opens with the stack of rules active from there on and closes with the stack below it; each
URL takes the stack of the last border before it and the longest rule in it whose path fits.

URLs are dealt to the sweeps by page, so a busy host is shared by all of them. Everything is
a native column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^[^?#]*", 0)
    slash = F.instr(rest, "/")
    host = F.when(slash > 0, F.substring(rest, F.lit(1), slash - 1)).otherwise(rest)
    path = F.when(slash > 0, F.substring(rest, slash, F.length(rest))).otherwise("")
    return F.translate(host, _UPPER, _LOWER), path


def host_key(host: Column) -> Column:
    """Labels from the top domain down, each closed by a sign that sorts before any other."""
    labels = F.split(F.translate(host, "\x01\x02", "\x03\x03"), r"\.")
    return F.concat(F.array_join(F.reverse(labels), "\x01"), F.lit("\x01"))


def _borders(rules: DataFrame) -> DataFrame:
    """Borders of each rule host's interval (``key``) and the ``stack`` of rules after them."""
    text = F.concat("host", "path")
    hosts = rules.groupBy(host_key("host").alias("key")).agg(F.collect_set(F.struct(
        F.length(text).alias("size"), text.alias("rule"), "path", "verdict")).alias("own"))
    uppers = hosts.select("key", F.explode(F.sequence(F.lit(1), F.size(F.split("key", "\x01")) - 1)).alias("n"))
    uppers = uppers.select("key", F.concat(
        F.array_join(F.slice(F.split("key", "\x01"), F.lit(1), F.col("n")), "\x01"), F.lit("\x01")).alias("upper"))
    active = uppers.join(hosts.select(F.col("key").alias("upper"), "own"), "upper")
    opened = active.groupBy("key").agg(F.flatten(F.collect_list("own")).alias("stack"))
    # The keys of subdomains start with the host's key, so they end before its other border.
    closed = active.groupBy(F.concat(F.expr("left(key, length(key) - 1)"), F.lit("\x02")).alias("key")).agg(
        F.flatten(F.collect_list(F.when(F.col("upper") != F.col("key"), F.col("own")))).alias("stack"))
    return opened.union(closed)


def judge(pages: DataFrame, rules: DataFrame, default: str = DEFAULT, spread: int | None = None) -> DataFrame:
    """Judge the ``url`` of each row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains
    if the URL's path starts with the rule's; the longest rule wins, and of equally long ones
    the last by text. Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path, or
    null) and ``verdict`` (``default`` where no rule fits). Null URLs have an empty host and
    path. ``spread`` is the number of sweeps that share the pages, by default the session's
    shuffle partitions; each sorts its pages with the borders of all rules and may spill.
    """
    spread = spread or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"),
                        F.pmod(F.xxhash64("page_id", "url"), F.lit(spread)).cast("int").alias("sweep"))
    urls = urls.select("sweep", host_key("host").alias("key"), F.lit(1).alias("order"), "page_id", "host", "path")
    borders = _borders(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("sweep"), "key", F.lit(0).alias("order"), "stack")
    before = Window.partitionBy("sweep").orderBy("key", "order").rowsBetween(Window.unboundedPreceding, 0)
    found = (urls.unionByName(borders, allowMissingColumns=True)
             .withColumn("stack", F.last("stack", ignorenulls=True).over(before)).where("order = 1"))
    best = F.array_max(F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"])))
    return found.select("page_id", "host", "path", best.alias("best")).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
