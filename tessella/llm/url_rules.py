"""Judge URLs by host and path rules.

A rule names a host and the beginning of a path, like ``example.net/en/``; it fits that host and all its
subdomains.  Each distinct URL is expanded into every pair of a host suffix and a path prefix that a
rule could name.  The pairs meet the rules in an equi-join on the first 32 bits of their digest; the full
digest then confirms the match, and the longest rule decides.

Everything is DataFrame expressions.  Null URLs and URLs without ``://`` have an empty host and path, and fit
no rule.  URLs that fit no rule get the default verdict.  Repeated rows are judged alike and all kept.  Equal
rules with different verdicts count as a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table

#: (verdict, host, path)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def digest(host: Column, path: Column) -> Column:
    """The full digest of a host and path expression; a zero byte keeps the two apart."""
    return F.sha2(F.concat(host, F.lit("\0"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url",
               default: str = ALLOW) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has the columns verdict, host and path.  Lists of rules may be large: Spark broadcasts them
    only below its threshold.
    """
    listed = (rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
              .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
              .withColumn("full", digest(F.col("host"), F.col("path")))
              .select(F.substring("full", 1, 8).alias("short"), "full", "verdict",
                      F.concat("host", "path").alias("rule")))
    # the lengths that paths of rules have: at most as many as a URL has characters
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect() if r[0] is not None)
    named = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"),
                         url_path(F.col(url)).alias("path"))
    prefixes = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    places = named.select("host", "path").distinct()
    tried = (places.where("host <> ''").withColumn("suffix", F.explode(host_suffixes(F.col("host"))))
             .withColumn("prefix", F.explode(prefixes)).withColumn("digest", digest(F.col("suffix"), F.col("prefix")))
             .withColumn("short", F.substring("digest", 1, 8)))
    best = (tried.join(listed, "short").where(F.col("digest") == F.col("full"))
            .groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best")))
    return named.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def url_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(table(spark, data_dir, "pages"), rules)
