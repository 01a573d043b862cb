"""The shrunk shares of hosts on made-up outcomes, against plain Python."""

import math
import random
from collections import defaultdict

import pytest

from clickpath.llm import url_filter


def shrunk(rows: dict, prior: dict) -> tuple[dict, float]:
    """The posterior mean of each (n, bad) under a prior mean, and the fitted strength of the prior."""
    spread = sum((bad - n * prior[key]) ** 2 for key, (n, bad) in rows.items())
    chance = sum(n * prior[key] * (1 - prior[key]) for key, (n, _) in rows.items())
    weight = sum(n * prior[key] * (1 - prior[key]) * (n - 1) for key, (n, _) in rows.items())
    strength = 1 / min(max((spread - chance) / weight, 0.001), 0.5) - 1
    return {key: (bad + strength * prior[key]) / (n + strength) for key, (n, bad) in rows.items()}, strength


def summed(rows: dict, of) -> dict:
    sums = defaultdict(lambda: (0, 0))
    for key, (n, bad) in rows.items():
        sums[of(key)] = (sums[of(key)][0] + n, sums[of(key)][1] + bad)
    return sums


def test_posteriors_equal_plain_python(spark):
    draw = random.Random(8)
    hosts = [f"{sub}.{name}.{end}" for end in ("org", "net", "co.uk") for name in ("one", "two", "six") for sub in ("a", "b")]
    outcomes = [(host, int(draw.random() < 0.1 + 0.15 * (i % 6))) for i, host in enumerate(hosts) for _ in range(5 + 7 * (i % 4))]
    rows = {host: (sum(h == host for h, _ in outcomes), sum(bad for h, bad in outcomes if h == host)) for host in hosts}
    domain = lambda host: host.split(".", 1)[1]
    suffix = lambda name: name.split(".", 1)[1]
    domains = summed(rows, domain)
    suffixes = summed(domains, suffix)
    overall = (sum(bad for _, bad in outcomes) + 0.5) / (len(outcomes) + 1)
    by_suffix, _ = shrunk(suffixes, dict.fromkeys(suffixes, overall))
    by_domain, _ = shrunk(domains, {name: by_suffix[suffix(name)] for name in domains})
    shares, strength = shrunk(rows, {host: by_domain[domain(host)] for host in rows})
    found = {row["host"]: row for row in url_filter.host_reputation(spark.createDataFrame([*outcomes, ("c.one.org", None)], "host string, bad int")).collect()}
    assert set(found) == set(hosts)
    for host, share in shares.items():
        lower = share - url_filter.DEVIATIONS * math.sqrt(share * (1 - share) / (rows[host][0] + strength + 1))
        assert (found[host]["share"], found[host]["lower"]) == pytest.approx((share, max(lower, 0)))
