"""Allow and block pages by host and path rules, as safe-browsing lists do.

Each URL is expanded into every suffix of its host combined with every prefix
of its path whose length occurs among the rules.  The expansions meet the rules
in an equi-join on the first characters of a SHA-256 digest; the full digest
then confirms the match, and the longest matching rule decides.  The join works
on distinct (host, path) pairs, so a page that repeats a million times is
expanded once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHORT_DIGEST = 8
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def url_host(url: Column) -> Column:
    """Text between the first :// and the next /, ? or #, with A-Z lower-cased; empty without ://."""
    host = F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text from the host's end up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, SHORT_DIGEST)


def host_suffixes(host: Column) -> Column:
    """The host itself and every parent domain: a.b.c gives a.b.c, b.c and c."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels) - i + 1), "."),
    )


def path_prefixes(path: Column, lengths: list[int]) -> Column:
    """The prefixes of path that have one of the given lengths."""
    wanted = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))
    return F.transform(wanted, lambda n: F.substring(path, F.lit(1), n))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """pages with host, path, rule and verdict columns, replacing columns of those names.

    rules has verdict, host and path.  A rule fits its host and all subdomains
    when the page's path starts with the rule's path.  The longest fitting rule
    wins; of equally long ones the longer host, then block over allow.  Pages
    that no rule fits, with an empty or missing URL included, have a NULL rule
    and the default verdict.  An empty rule table fits nothing.
    """
    known = rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.sha2(F.concat("host", "path"), 256).alias("_rule_digest"),
        F.struct(
            (F.length("host") + F.length("path")).alias("length"),
            F.length("host").alias("host_length"),
            F.col("verdict").alias("verdict"),
            F.concat("host", "path").alias("rule"),
        ).alias("_fit"),
    )
    lengths = [r[0] for r in rules.select(F.length("path").alias("n")).dropna().distinct().collect()]

    named = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    addresses = named.select("host", "path").distinct()
    expanded = (
        addresses.select("host", "path", F.explode(host_suffixes(F.col("host"))).alias("_suffix"))
        .select("host", "path", "_suffix", F.explode(path_prefixes(F.col("path"), lengths or [0])).alias("_prefix"))
        .select("host", "path", F.sha2(F.concat("_suffix", "_prefix"), 256).alias("_digest"))
    )
    fits = expanded.join(
        known,
        (_short(expanded["_digest"]) == _short(known["_rule_digest"])) & (expanded["_digest"] == known["_rule_digest"]),
    )
    best = fits.groupBy("host", "path").agg(F.max("_fit").alias("_best"))
    return (
        named.join(best, ["host", "path"], "left")
        .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce(F.col("_best.verdict"), F.lit(default))})
        .select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", "rule", "verdict")
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """page_id, host, path, rule and verdict of every page under the site rules."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(SITE_RULES, "verdict string, host string, path string")
    return judge(pages, rules).drop("url")
