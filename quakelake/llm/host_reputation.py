"""Filtering URLs by curated rules and by the reputation of their hosts.

Labelled outcomes are counted by host, registered domain and suffix. Each level's rate of bad pages
is a beta-binomial posterior whose prior is the level above, so that hosts with few labels
lean on their domain. A host is blocked if even the lower bound of its rate is too high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, str, str]  # verdict, host, path
#: Curated rules; the longest that fits a URL decides.
RULES: tuple[Rule, ...] = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Parts that a busy host's pages are dealt into when they meet its reputation.
SALTS = 32


def _host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def _rule(rules: Sequence[Rule], index: int) -> Column:
    """The deciding rule's text (index 1) or verdict (0); null where no rule fits."""
    choices = []
    for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        choices.append(F.when(fits, F.lit((verdict, host + path)[index])))
    return F.coalesce(*choices, F.lit(None).cast("string"))


def _strength(level: DataFrame) -> float:
    """How many labels the prior of a level is worth, by the method of moments; between 1 and 1000."""
    total = level.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("groups"), F.sum(F.try_divide(F.col("bad") * F.col("bad"), F.col("n"))).alias("squares")).first()
    if not total["n"]:
        return 1.0
    mean = total["bad"] / total["n"]
    noise = mean * (1 - mean)
    spread = total["squares"] / total["n"] - mean * mean - noise * total["groups"] / total["n"]
    return min(1000.0, max(1.0, noise / spread - 1)) if spread > 0 else 1000.0


def host_rates(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """host, bad_rate and lowest_rate (its lower bound) from outcomes with url and bad (boolean).

    A page without outcome has a null bad; a host with such pages alone has its domain's rate.
    """
    labelled = outcomes.select(_host(F.col("url")).alias("host"), F.col("bad").cast("long").alias("bad"))
    hosts = labelled.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = hosts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("n"), F.sum("bad")).first()
    rate = F.lit((total[1] or 0) / (total[0] or 1))

    def posterior(prior: Column, strength: float) -> Column:
        return (prior * strength + F.col("bad")) / (strength + F.col("n"))

    suffixes = suffixes.select("suffix", posterior(rate, _strength(suffixes)).alias("suffix_rate"))
    domains = domains.join(suffixes, "suffix").select("domain", posterior(F.col("suffix_rate"), _strength(domains)).alias("domain_rate"))
    strength = _strength(hosts)
    # Salted, as most hosts may belong to one domain.
    part = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("part")
    hosts = hosts.withColumn("part", F.pmod(F.xxhash64("host"), F.lit(SALTS)).cast("int")).join(domains.select("*", part), ["domain", "part"])
    hosts = hosts.withColumn("bad_rate", posterior(F.col("domain_rate"), strength))
    error = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("n") + strength + 1))
    return hosts.select("host", "bad_rate", (F.col("bad_rate") - z * error).alias("lowest_rate"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = RULES, worst: float = 0.5) -> DataFrame:
    """Per page: host, path, the deciding rule, the verdict and the host's estimated rate of bad pages.

    Without a rule, a page is blocked if its host's lower bound exceeds worst. A host without
    labels has its domain's rate. A missing URL or one without "://" has an empty host and path. Every row is kept.
    """
    parts = pages.select("page_id", _host(F.col("url")).alias("host"), F.coalesce(F.regexp_extract("url", URL, 2), F.lit("")).alias("path"))
    parts = parts.withColumn("part", F.pmod(F.xxhash64("page_id", "path"), F.lit(SALTS)).cast("int"))
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    rates = host_rates(outcomes.select("url", "bad").unionByName(unlabelled)).select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("part"))
    learned = F.when(F.col("lowest_rate") > worst, "block").otherwise("allow")
    return parts.join(rates, ["host", "part"], "left").select(
        "page_id", "host", "path", _rule(rules, 1).alias("rule"), F.coalesce(_rule(rules, 0), learned).alias("verdict"), "bad_rate"
    )
