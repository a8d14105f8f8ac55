"""Blocking and allowing pages by URL rules, looked up by hashed host-suffix and path-prefix expressions.

A rule names a host and a path. It fits that host and its subdomains if the
URL's path starts with the rule's. Each URL is expanded into every pair of a
host suffix (of as many labels as rules have) and a path prefix (at the lengths
that rules have). Expressions meet the rules in an equi-join on the first four bytes of
their SHA-256, and the full digests confirm the hit. The longest rule wins; a
URL that no rule fits is allowed.

URLs are first reduced to distinct hosts with the part of the path that rules
can see, so each combination is expanded once, however many pages it has.

Null URLs and URLs without ``://`` have an empty host and path, fit no rule and
are allowed. Of rules that repeat a host and path, block wins over allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host, path and verdict of each rule.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _hashed(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("digest", F.sha2(F.concat_ws(" ", "rule_host", "rule_path"), 256))
            .withColumn("prefix", F.substring("digest", 1, 8)))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with host, path, rule (host and path in one, or null) and verdict.

    ``rules`` has columns host, path and verdict (``allow`` or ``block``).
    """
    lengths = [r[0] for r in rules.select(F.length("path")).where("path is not null").distinct().collect()]
    named = (rules.where("host is not null and path is not null").groupBy(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"))
             .agg(F.max("verdict").alias("verdict")))
    sizes = [r[0] for r in named.select(F.size(F.split("rule_host", r"\."))).distinct().collect()]
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    # The input's columns travel as one, so their names can't clash with those used here.
    split = pages.select(F.struct("*").alias("row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    split = split.withColumn("_seen", F.substring("path", 1, max(lengths, default=0)))

    seen = split.select("host", "_seen").distinct()
    suffixes = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in sorted(sizes)]).cast("array<string>"))
    heads = F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>"), lambda n: n <= F.length("_seen"))
    expressions = _hashed(seen.withColumn("rule_host", F.explode(suffixes)).withColumn("_n", F.explode(heads))
                          .withColumn("rule_path", F.substring(F.col("_seen"), F.lit(1), F.col("_n"))))
    fits = (expressions.alias("e").join(_hashed(named).alias("r"), F.col("e.prefix") == F.col("r.prefix"))
            .where("e.digest = r.digest and e.rule_host = r.rule_host and e.rule_path = r.rule_path")
            .select("host", "_seen", F.concat("r.rule_host", "r.rule_path").alias("rule"), F.length("r.rule_host").alias("size"), "verdict"))
    best = (fits.groupBy("host", "_seen").agg(F.max(F.struct(F.length("rule"), "size", "rule", "verdict")).alias("best"))
            .select("host", "_seen", "best.rule", "best.verdict"))
    return (split.join(best, ["host", "_seen"], "left")
            .select(*[F.col("row")[c].alias(c) for c in own], "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")))
