"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and the start of a path. It fits a URL whose host is the rule's host or one
of its subdomains and whose path starts with the rule's path; of several fitting rules the
longest decides. Each URL is expanded into the (host suffix, path prefix) expressions that could
be a rule, the expressions meet the rules in an equi-join on a 32-bit hash prefix, and only equal
SHA-256 digests count as a match. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.store import read_documents

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (verdict, host, path start)
CRAWL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Rules (verdict, host, path) with their digests. Of equal rules a block wins."""
    found = (rules.select("verdict", F.translate("host", UPPER, LOWER).alias("host"), "path")
             .where(F.col("host").isNotNull() & F.col("path").isNotNull() & (F.col("host") != ""))
             .groupBy("host", "path").agg(F.max("verdict").alias("rule_verdict")))
    digest = _digest(F.col("host"), F.col("path"))
    return found.select(_short(digest).alias("short"), digest.alias("digest"), "rule_verdict",
                        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
                        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length"))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to the rows of ``urls``.

    ``rules`` holds verdict (allow or block), host and path. The longest fitting rule (host and
    path together, then the longer host) decides; without one, ``rule`` is null and the verdict is
    ``default``. A null URL or one without ``://`` has an empty host and path and fits no rule.
    Repeated rows are judged alike; input columns named like an output are replaced.

    Only the combinations of label count and path length that occur among the rules are expanded:
    a list bounded by the number of rule shapes, not by the URLs.
    """
    prepared = prepare_rules(rules)
    shapes = [(r["labels"], r["path_length"]) for r in prepared.select("labels", "path_length").distinct().collect()]
    judged = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not shapes:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    labels = F.size(F.split("host", r"\."))
    expressions = F.array(*[
        F.when((labels >= n) & (F.length("path") >= k),
               _digest(F.substring_index("host", ".", -n), F.substring("path", 1, k)))
        for n, k in sorted(shapes)])
    places = judged.where("host != ''").select("host", "path").distinct()
    hashed = (places.select("host", "path", F.explode(F.array_compact(expressions)).alias("found"))
              .withColumn("short", _short(F.col("found"))))
    best = (hashed.join(prepared, "short").where(F.col("found") == F.col("digest"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("size"), "host_length", "rule", "rule_verdict")).alias("best"))
            .select("host", "path", "best.rule", F.col("best.rule_verdict").alias("verdict")))
    return (judged.drop("rule", "verdict").join(best, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))


def crawl_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the crawl with its host, path, deciding rule and verdict."""
    rules = spark.createDataFrame(CRAWL_RULES, "verdict string, host string, path string")
    pages = read_documents(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
