"""Allow and block rules for URLs, matched by a sort-merge range join.

A host is keyed by its labels in reverse (``www.example.org`` becomes
``org/example/www/``), so a host and all its subdomains form one interval of
the sorted keys (no host can hold a slash). URLs and rules are cut into the same key ranges; a rule goes to
every range that its interval touches. In each range one sweep over the sorted
hosts keeps a stack of the rule hosts that enclose the current one, each with
its path prefixes in sorted order. Among all rules on the stack that fit, the
longest wins.

The cuts lie between URLs, not hosts, so a host with any share of all URLs is
spread over many ranges.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesheet.llm.columns import ranges_for

END = "\U0010ffff"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; empty for null or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


class PathRules:
    """Path prefixes of one rule host. Each prefix knows the longest other one
    that it extends, so the prefixes of a path are a chain from the last prefix
    that sorts before it."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        rules = sorted({path: (path, rule, verdict) for path, rule, verdict in sorted(rules, reverse=True)}.values())
        self.paths, self.rules, self.outer = [r[0] for r in rules], rules, []
        open_: list[int] = []
        for i, path in enumerate(self.paths):
            while open_ and not path.startswith(self.paths[open_[-1]]):
                open_.pop()
            self.outer.append(open_[-1] if open_ else -1)
            open_.append(i)

    def longest(self, path: str) -> tuple[str, str, str] | None:
        i = bisect_right(self.paths, path) - 1
        while i >= 0 and not path.startswith(self.paths[i]):
            i = self.outer[i]
        return self.rules[i] if i >= 0 else None


def sweep(urls: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """Judge the URLs of one range with the rules whose intervals touch it."""
    urls = urls.sort_values("host_key", kind="stable")
    hosts = [(k, PathRules(list(zip(g["path"], g["rule"], g["verdict"]))))
             for k, g in rules.groupby("host_key", sort=True)]
    stack: list[tuple[str, PathRules]] = []
    found, verdicts, ahead = [], [], 0
    for key, path in zip(urls["host_key"], urls["path"]):
        while ahead < len(hosts) and hosts[ahead][0] <= key:
            while stack and not hosts[ahead][0].startswith(stack[-1][0]):
                stack.pop()
            stack.append(hosts[ahead])
            ahead += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        fits = [r for _, paths in reversed(stack) if (r := paths.longest(path))]
        best = max(fits, key=lambda r: len(r[1]), default=(None, None, None))  # of equal length: the closest host
        found.append(best[1])
        verdicts.append(best[2])
    return pd.DataFrame({c: urls[c].tolist() for c in ("_key", "host", "path")} | {"rule": found, "verdict": verdicts}, dtype=object)


def judge_urls(df: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow",
               rows_per_range: int = 100_000) -> DataFrame:
    """One row per input row: ``key``, ``host``, ``path``, the winning ``rule``
    (null if none fits) and its ``verdict`` (else ``default``).

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the path starts with the rule's; the longest host and path
    together wins, then the closer host. Rules repeated with two verdicts count
    as ``block``. URLs that are null or have no ``://`` have an empty host and
    path and fit no rule; repeated rows are judged alike; other columns are
    ignored.
    """
    u = df.select(F.col(key).alias("_key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    # the hash parts rows of one host, and even of one URL
    u = u.withColumn("host_key", host_key(F.col("host"))).withColumn(
        "_at", F.concat("host_key", F.hex(F.xxhash64("path", "_key"))))
    rows = u.count()
    n = ranges_for(df, rows, rows_per_range)
    # Spark sorts a sample of the keys into ranges; only where each range starts comes to the driver
    some = u.select("_at").sample(min(1.0, 40 * n / max(rows, 1)), 42).repartitionByRange(n, "_at")
    starts = some.groupBy(F.spark_partition_id()).agg(F.min("_at").alias("_at"))
    cuts = np.array(sorted(r["_at"] for r in starts.select("_at").collect())[1:], object)

    @F.pandas_udf("int")
    def range_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, at.to_numpy(object), side="right").astype("int32"))

    r = rules.select(host_key(F.lower("host")).alias("host_key"), F.col("path"), F.concat("host", "path").alias("rule"), "verdict")
    r = r.withColumn("_range", F.explode(F.sequence(range_of("host_key"), range_of(F.concat("host_key", F.lit(END))))))
    kind = df.schema[key].dataType.simpleString()
    judged = (u.withColumn("_range", range_of("_at")).groupBy("_range").cogroup(r.groupBy("_range"))
              .applyInPandas(sweep, f"_key {kind}, host string, path string, rule string, verdict string"))
    return judged.select(F.col("_key").alias(key), "host", "path", "rule",
                         F.coalesce("verdict", F.lit(default)).alias("verdict"))
