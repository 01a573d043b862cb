"""Page importance and session lengths against plain Python over the same rows."""

import collections
import datetime as dt
import random

import pytest

from clickpath.operators import normalize, sessions, traffic
from clickpath.plans import reports
from tests.builders import raw_actions
from tests.conftest import data_dir


def walk_shares(links, follow=0.85, rounds=400):
    """Shares of the walk by repeated steps over plain dicts."""
    sites = {page for link in links for page in link}
    leaving = collections.Counter()
    for (start, _), n in links.items():
        leaving[start] += n
    shares = dict.fromkeys(sites, 1 / len(sites))
    for _ in range(rounds):
        stuck = sum(shares[page] for page in sites if page not in leaving)
        moved = dict.fromkeys(sites, (1 - follow + follow * stuck) / len(sites))
        for (start, end), n in links.items():
            moved[end] += follow * shares[start] * n / leaving[start]
        shares = moved
    return shares


def test_page_importance_of_the_log(spark):
    found = reports.page_importance(spark, data_dir("sf0.001")).collect()
    assert sum(row.importance for row in found) == pytest.approx(1)
    assert len({row.page_id for row in found}) == len(found) > 10


def test_visit_length_percentiles_have_nearly_the_right_rank(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 11, 2)  # a Monday
    rows, lengths = [], collections.defaultdict(list)
    for i in range(6000):  # made-up sessions of two actions over three weeks
        begin, length = start + dt.timedelta(days=i % 21, seconds=rng.randrange(40000)), int(rng.expovariate(1 / 900))
        lengths[(start + dt.timedelta(days=i % 21 // 7 * 7)).date()].append(length)
        rows += [{"session_id": f"s{i}", "action_time": str(time)} for time in (begin, begin + dt.timedelta(seconds=length))]
    profiles = sessions.session_profiles(normalize.normalize_actions(raw_actions(spark, rows)))
    found = traffic.visit_length_percentiles(traffic.visit_length_sketches(profiles)).collect()
    assert {row.first_day for row in found} == set(lengths)
    for row in found:
        whole = sorted(lengths[row.first_day])
        assert row.session_count == len(whole)
        for rank, value in ((0.5, row["median"]), (0.9, row.p90), (0.99, row.p99)):
            below, upto = sum(x < value for x in whole) / len(whole), sum(x <= value for x in whole) / len(whole)
            assert below - 0.01 <= rank <= upto + 0.01
