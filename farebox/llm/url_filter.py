"""Judge page URLs by allow and block rules, and by patterns of unwanted hosts.

Rules are indexed by the rarest literal token that each needs. The tokens of a URL fetch
its candidate rules by an equi-join, and only those candidates run a regular expression, so
the work follows the number of URLs and not URLs times rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host, path, verdict): a rule fits its host and all subdomains, where the path starts so.
DEFAULT_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: Whole words in a host name that mark unwanted sites.
DEFAULT_PATTERNS = ("spam-farm", "cheap-pills", "casino", "porn", "xxx", "viagra", "malware", "phishing")


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_path_rules(spark: SparkSession, rules=DEFAULT_RULES) -> DataFrame:
    """Rule table (rule, pattern, literal, rank, verdict) of host and path rules.

    ``literal`` is the part whose tokens every fitting URL holds whole: the host and the path
    up to its last separator. Longer rules have the higher rank.
    """
    values = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
                       for h, p, v in rules])
    rule = F.concat("host", "path")
    quoted = F.regexp_replace(rule, r"([^A-Za-z0-9/])", r"\\$1")
    return spark.range(1).select(F.inline(values)).select(
        rule.alias("rule"),
        F.concat(F.lit(r"^(?:[^/]*\.)?"), quoted).alias("pattern"),
        F.concat("host", F.regexp_replace("path", r"[A-Za-z0-9]+$", "")).alias("literal"),
        F.length(rule).alias("rank"),
        "verdict",
    )


def host_word_rules(spark: SparkSession, words=DEFAULT_PATTERNS) -> DataFrame:
    """Rule table that blocks hosts holding one of the words between separators.

    These rank below every host and path rule and leave the ``rule`` column null.
    """
    return spark.range(1).select(F.explode(F.array(*map(F.lit, words))).alias("word")).select(
        F.lit(None).cast("string").alias("rule"),
        F.concat(F.lit(r"^(?:[^/]*[^a-z0-9/])?"), F.regexp_replace("word", r"([^A-Za-z0-9])", r"\\$1"),
                 F.lit(r"(?![a-z0-9])[^/]*(?:/|$)")).alias("pattern"),
        F.col("word").alias("literal"),
        F.lit(0).alias("rank"),
        F.lit("block").alias("verdict"),
    )


def _tokens(text: Column) -> Column:
    """Distinct alphanumeric runs, plus the empty token that every text has."""
    return F.array_distinct(F.split(F.concat(F.lit("/"), F.translate(text, UPPER, LOWER)), "[^a-z0-9]+"))


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add to each rule its ``token``: the one that the fewest addresses hold.

    Counts cover all addresses, limited to tokens that a rule needs. A rule without any
    literal token gets the empty one, which fetches it for every address.
    """
    needed = rules.select("*", F.explode(_tokens(F.col("literal"))).alias("token"))
    counts = (
        addresses.select(F.explode(_tokens(F.col("address"))).alias("token"))
        .join(needed.select("token").distinct(), "token", "left_semi")
        .groupBy("token").agg(F.count("*").alias("n"))
    )
    rarity = F.struct(F.col("token") == "", F.coalesce("n", F.lit(0)), -F.length("token"), "token")
    return needed.join(counts, "token", "left").groupBy("rule", "pattern", "rank", "verdict").agg(
        F.min_by("token", rarity).alias("token"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add host, path, rule, verdict and matched pattern to every row of ``pages``.

    The rule of the highest rank wins, then the smaller pattern. Pages that no rule fits are
    allowed. A null URL or one without ``://`` has an empty host and path and is allowed.
    Repeated rows stay repeated; other columns pass through, and columns of ``pages`` named
    like a result column are replaced.
    """
    added = ["host", "path", "rule", "verdict", "pattern"]
    rows = pages.drop(*[c for c in added if c != url]).withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    addresses = rows.where(F.col("host") != "").select(F.concat("host", "path").alias("address"))
    best = (
        addresses.select("address", F.explode(_tokens(F.col("address"))).alias("token"))
        .join(index_rules(rules, addresses), "token")
        .where(F.expr("address rlike pattern"))
        .groupBy("address")
        .agg(F.min(F.struct((-F.col("rank")).alias("order"), "pattern", "rule", "verdict")).alias("best"))
    )
    return (
        rows.withColumn("address", F.concat("host", "path"))
        .join(best, "address", "left")
        .select(*rows.columns, F.col("best.rule").alias("rule"),
                F.coalesce("best.verdict", F.lit("allow")).alias("verdict"), F.col("best.pattern").alias("pattern"))
    )
