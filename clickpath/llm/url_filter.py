"""URL filtering by host reputation with empirical-Bayes shrinkage, in DataFrame operations only.

A host with few labelled pages says little by itself. Its share of bad pages is shrunk towards that
of its registered domain, which is shrunk towards its suffix, and that towards all pages. How strongly
each level shrinks is a beta-binomial prior fitted to how much the shares at that level really differ.
A url is blocked if even the lower bound of its host's posterior is above the accepted share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD_SHARE = 0.5  # accepted share of bad pages
DEVIATIONS = 1.64  # below the posterior mean: a bound that holds with a probability of about 95 %

#: Second-level labels under which the public registers domains below a two-letter suffix, as in co.uk.
_SECOND_LEVEL = ["ac", "co", "com", "edu", "gov", "net", "org"]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffix_labels(host: Column) -> Column:
    labels = F.split(host, r"\.")
    two = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.element_at(labels, -2).isin(_SECOND_LEVEL)
    return F.when(two, 2).otherwise(1)


def _last_labels(host: Column, n: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")


def _matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits. A rule ``host/path`` fits its host and all subdomains where the path begins so."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _shrunk(level: DataFrame, parent: str) -> DataFrame:
    """Adds the posterior of each row's share of bad pages, given ``n``, ``bad`` and the parent's posterior mean ``prior``.

    The prior's strength comes from the method of moments: how far the shares differ beyond chance.
    """
    expected = F.col("n") * F.col("prior") * (1 - F.col("prior"))
    moments = level.agg(
        F.sum((F.col("bad") - F.col("n") * F.col("prior")) ** 2).alias("spread"), F.sum(expected).alias("chance"), F.sum(expected * (F.col("n") - 1)).alias("weight")
    )
    # Var(bad) = n p (1 - p) (1 + (n - 1) / (strength + 1))
    likeness = F.least(F.greatest((F.col("spread") - F.col("chance")) / F.nullif("weight", F.lit(0)), F.lit(0.001)), F.lit(0.5))
    strength = moments.select(F.coalesce(1 / likeness - 1, F.lit(10.0)).alias("strength"))
    return level.join(F.broadcast(strength), F.lit(True)).withColumn(parent, (F.col("bad") + F.col("strength") * F.col("prior")) / (F.col("n") + F.col("strength")))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Each host's posterior share of bad pages, from ``outcomes`` (host, bad): ``host``, ``labelled``, ``share`` and the ``lower`` bound."""
    hosts = outcomes.filter("bad is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    suffix_size = _suffix_labels(F.col("host"))
    hosts = hosts.withColumns({"suffix": _last_labels(F.col("host"), suffix_size), "domain": _last_labels(F.col("host"), suffix_size + 1)})
    sums = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = hosts.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("prior"))  # one row
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).join(F.broadcast(overall), F.lit(True)), "mean").select("suffix", F.col("mean").alias("prior"))
    domains = _shrunk(hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes, "suffix"), "mean").select("domain", F.col("mean").alias("prior"))
    judged = _shrunk(hosts.join(domains, "domain"), "share")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("strength") + 1))
    return judged.select("host", F.col("n").alias("labelled"), "share", F.greatest(F.col("share") - DEVIATIONS * deviation, F.lit(0.0)).alias("lower"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Every page's host, path, the rule that fits its url if any, and the verdict ``allow`` or ``block``.

    ``pages`` has page_id and url, ``outcomes`` page_id and bad (1 or 0) for labelled pages, and ``rules`` pairs
    of a ``host/path`` and a verdict. A null url, or one without ``://``, has an empty host and path. Hosts
    without a labelled page are allowed. Repeated pages each get a row.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labelled = urls.join(outcomes.filter("bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad")), "page_id").select("host", "bad")
    verdicts = F.create_map(*(F.lit(x) for rule in rules for x in rule)) if rules else F.create_map().cast("map<string,string>")
    reputation = host_reputation(labelled).withColumnRenamed("host", "judged host")
    judged = urls.join(reputation, urls["host"] == reputation["judged host"], "left").withColumn("rule", _matching_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("lower") > BAD_SHARE, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], by_host).alias("verdict"), "share", "lower")
