"""URL filtering by host reputation.

Labelled page outcomes (bad or good) are counted per host. A host with few outcomes says little on its
own, so its rate of bad pages is shrunk towards that of its registered domain, which is shrunk towards
its suffix, which is shrunk towards all pages: at each level the parent's posterior mean is the mean of a
beta prior whose weight is estimated from how much the children differ (empirical Bayes). A host is
blocked when the lower bound of its posterior rate is above a limit, so a few bad pages never block it.
Explicit allow and block rules come first. Everything is grouped per host, so the tables joined to the
pages have one row per host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.sources.workspace import stage

# Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.jp", "co.nz", "com.br", "co.in", "co.za"]


@dataclass(frozen=True)
class Rule:
    """allow or block a host and all its subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """Lower-cased text between the first :// and the next / ? # or the end; empty without ://."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    return F.translate(F.coalesce(rest, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text after the host up to ? # or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain_of(host: Column) -> Column:
    """The suffix and one label more."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fitting = F.when(fits, found).otherwise(fitting)
    return fitting


def _shrunk(counts: DataFrame, level: str) -> DataFrame:
    """Posterior parameters of each child under its parent's mean.

    The prior's weight comes from the moments of the children's rates: binomial noise explains part of
    their spread, and what is left over is how much children really differ.
    """
    mean, n, bad = F.col("parent_mean"), F.col("n"), F.col("bad")
    noise = F.when(n > 0, mean * (1 - mean))  # children without outcomes tell nothing about the spread
    fit = counts.groupBy().agg(
        F.sum(n * F.pow(F.try_divide(bad, n) - mean, 2)).alias("spread"), F.sum(noise).alias("noise"),
        F.sum(n * noise).alias("scale"),
    )
    # between-children share of the variance, within limits; its inverse less one is the prior's weight
    share = F.greatest(F.lit(0.001), F.least(F.lit(0.2), F.try_divide(F.col("spread") - F.col("noise"), F.col("scale"))))
    weight = F.coalesce(1 / share - 1, F.lit(10.0))
    # a prior can't be surer than its parent is
    return (
        counts.withColumn("one", F.lit(1))
        .join(fit.select(F.lit(1).alias("one"), weight.alias("weight")), "one")
        .withColumn("weight", F.least("weight", "parent_weight"))
        .select(level,
                (F.col("weight") * mean + bad).alias("alpha"),
                (F.col("weight") * (1 - mean) + n - bad).alias("beta"))
    )


def host_reputation(outcomes: DataFrame, hosts: DataFrame, deviations: float = 2.0) -> DataFrame:
    """outcomes: (host, bad 0/1); hosts: (host), all hosts to rate. Returns (host, bad_rate, bad_rate_low).

    Hosts without outcomes get their domain's rate, domains without any their suffix's, and so on; with
    no outcomes at all the rate is one half with a lower bound far below any limit.
    """
    levels = [("suffix", suffix_of(F.col("host"))), ("domain", registered_domain_of(F.col("host")))]
    named = hosts.select("host").distinct().select("host", *[c.alias(n) for n, c in levels])
    counted = outcomes.filter("bad is not null").groupBy("host").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("bad").cast("double").alias("bad"))
    per_host = stage(named.join(counted, "host", "left").fillna(0.0, ["n", "bad"]), "url_filter")  # read once for every level
    total = per_host.groupBy().agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("parent_mean"),
                                     (F.sum("n") + 2).alias("parent_weight"))
    parents, key = total.withColumn("all", F.lit(1)), "all"
    per_host = per_host.withColumn("all", F.lit(1))
    for level in ("suffix", "domain", "host"):
        counts = per_host.groupBy(level, key).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        rated = _shrunk(counts.join(parents, key), level)
        weight = F.col("alpha") + F.col("beta")
        parents, key = rated.select(level, (F.col("alpha") / weight).alias("parent_mean"), weight.alias("parent_weight")), level
    total_weight = F.col("alpha") + F.col("beta")
    rate = F.col("alpha") / total_weight
    sd = F.sqrt(rate * (1 - rate) / (total_weight + 1))
    return rated.select("host", rate.alias("bad_rate"), F.greatest(F.lit(0.0), rate - deviations * sd).alias("bad_rate_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], limit: float = 0.5) -> DataFrame:
    """pages: (page_id, url); outcomes: (host, bad 0/1). Returns page_id, host, path, rule, verdict and the
    host's bad_rate and bad_rate_low.

    The longest fitting rule decides, of equally long ones the last given; otherwise a host is blocked when bad_rate_low is above `limit`.
    A null url, or one without ://, has an empty host and path and the rating of the empty host.
    Repeated rows are judged alike; an empty table gives no rows.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rated = host_reputation(outcomes, parts)
    found = longest_rule(F.col("host"), F.col("path"), rules)
    return (
        parts.join(rated, "host", "left")
        .withColumn("found", found)
        .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                F.coalesce(F.col("found.verdict"), F.when(F.col("bad_rate_low") > limit, "block").otherwise("allow"))
                .alias("verdict"), "bad_rate", "bad_rate_low")
    )
