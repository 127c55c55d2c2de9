"""Allow and block lists for URLs, applied by a sort-merge range join.

A rule is a host and the start of a path.  Written with the host's labels
reversed, the URLs that it fits form one interval of sorted keys, and rules
nest like brackets.  Spark sorts the keys over ranges; a sweep over each
range keeps the stack of rules that are open at the current key, and the
innermost is the longest rule that fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lease_analytics.llm.common import read_table, saved

#: (host, path, verdict)
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
DEFAULT_VERDICT = "allow"
#: Rules that one sweep holds in memory; longer lists take several sweeps.
RULES_PER_SWEEP = 200_000
_BETWEEN = "\x00"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _keys(most_labels: int) -> Column:
    """A key for the host and for each of its parent domains that has at most ``most_labels`` labels."""
    labels = F.split("host", r"\.")
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels)))
    return F.transform(depths, lambda d: F.concat(F.array_join(F.reverse(F.slice(labels, -d, d)), "."), F.lit(_BETWEEN), F.col("path")))


def _sweep(rules: list[tuple[str, str, str]]):
    """A pass over sorted (host, path, key) rows that yields the innermost rule of each key that has one."""

    def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: list[tuple[str, str, str]] = []
        following = 0
        for batch in batches:
            found: dict[str, list] = {"host": [], "path": [], "rule": [], "verdict": []}
            for host, path, key in zip(*[c.to_pylist() for c in batch.columns]):
                while following < len(rules) and rules[following][0] <= key:
                    while opened and not rules[following][0].startswith(opened[-1][0]):
                        opened.pop()
                    opened.append(rules[following])
                    following += 1
                while opened and not key.startswith(opened[-1][0]):
                    opened.pop()
                if opened:
                    for name, value in zip(found, (host, path, *opened[-1][1:])):
                        found[name].append(value)
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.string()) for k, v in found.items()})

    return swept


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For the distinct (host, path) of ``urls`` that a rule fits: the longest ``rule`` and its ``verdict``.

    ``rules`` has host, path and verdict; of equal rules ``block`` holds.
    Of different rules of one length that fit the longer host holds.
    """
    listed = rules.filter("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    listed = saved(listed.withColumn("labels", F.size(F.split("host", r"\."))), "url-rules")
    n, most_labels = listed.agg(F.count(F.lit(1)), F.max("labels")).first()
    probes = urls.select("host", "path").distinct().filter("host <> ''")
    probes = probes.select("host", "path", F.explode(_keys(most_labels or 1)).alias("key"))
    # Many hosts share a parent domain's key, so ranges are cut by host as well.
    ordered = probes.repartitionByRange("key", "host", "path").sortWithinPartitions("key")
    found = None
    sweeps = max(1, -(-n // RULES_PER_SWEEP))
    for k in range(sweeps):
        part = listed.filter(F.pmod(F.xxhash64("host", "path"), F.lit(sweeps)) == k).collect()
        ruled = sorted((".".join(reversed(r["host"].split("."))) + _BETWEEN + r["path"], r["host"] + r["path"], r["verdict"]) for r in part)
        step = ordered.mapInArrow(_sweep(ruled), "host string, path string, rule string, verdict string")
        found = step if found is None else found.union(step)
    longest = F.struct(F.length("rule").alias("length"), F.length(F.substring_index("rule", "/", 1)).alias("host"), "rule", "verdict")
    return found.groupBy("host", "path").agg(F.max(longest).alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``; without a rule the verdict is ``DEFAULT_VERDICT``.

    A null URL or one without ``://`` has an empty host and path, which no rule fits.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.join(matching_rules(parts, rules), ["host", "path"], "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of ``SITE_RULES`` on every page."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_pages(read_table(spark, folder, "pages"), rules)
