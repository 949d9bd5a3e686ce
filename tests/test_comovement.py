"""Co-moving share lines against a comparison of all pairs, and linked groups
against plain Python."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from bourse.operators import comovement
from bourse.operators.components import linked_groups


def groups_of(links):
    own = {}

    def top(x):
        while own.setdefault(x, x) != x:
            x = own[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        own[b] = a
    return {x: top(x) for x in own}


def test_linked_groups_of_chains_stars_and_loops(spark):
    random = np.random.default_rng(1)
    links = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)] + [("star", f"s{i:02d}") for i in range(30)]
    links += [("x", "x"), ("y", "z"), ("z", "y")] + [(f"r{a}", f"r{b}") for a, b in random.integers(0, 80, (60, 2))]
    got = linked_groups(spark.createDataFrame(links, "a string, b string"))
    assert {r.node: r.group for r in got.collect()} == groups_of(links)
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.fixture(scope="module")
def closes():
    """Made-up share lines of companies: prices follow the company, with some
    noise, from one random day to another."""
    random = np.random.default_rng(7)
    days = [dt.date(2013, 1, 1) + dt.timedelta(i) for i in range(730) if i % 7 < 5]
    market, out = random.standard_normal(len(days)) * 0.4, {}
    for company in range(40):
        own = market + random.standard_normal(len(days))
        for line in range(int(random.integers(1, 5))):
            first, last = random.integers(0, 150), random.integers(380, len(days))
            change = own + random.standard_normal(len(days)) * random.uniform(0.1, 0.35)
            price = 50 * np.exp(np.cumsum(change) / 100)
            out[f"T{company:02d}{line}"] = {days[i]: float(price[i]) for i in range(first, last) if random.random() > 0.02}
    return out


def true_links(closes):
    changes = defaultdict(dict)
    for ticker, prices in closes.items():
        days = sorted(prices)
        for before, day in zip(days, days[1:]):
            changes[day.year, ticker][day] = prices[day] / prices[before] - 1
    for (year, a), x in changes.items():
        for (other, b), y in changes.items():
            common = x.keys() & y.keys()
            if year == other and a < b and len(common) >= 100:
                if np.corrcoef([x[d] for d in common], [y[d] for d in common])[0, 1] >= 0.9:
                    yield (year, a), (year, b)


def test_groups_hold_nearly_all_links_and_invent_none(spark, closes):
    rows = [(2 * i, t, d, c) for t, prices in closes.items() for i, (d, c) in enumerate(prices.items())]
    rows += [(i - 1, t, d, 1.0) for i, t, d, _ in rows[::40]]  # restated later
    rows += [(10 ** 6, "ZERO", dt.date(2013, 1, 2), 0.0), (10 ** 6 + 1, "NONE", dt.date(2013, 1, 2), None)]
    bars = spark.createDataFrame(rows, "bar_id long, ticker string, date date, close double")
    got = {(r.year, r.ticker): r for r in comovement.comovement_groups(bars).collect()}
    links = list(true_links(closes))
    whole = groups_of(links)
    together = sum(a in got and b in got and got[a].group_id == got[b].group_id for a, b in links)
    assert len(links) > 60 and together >= 0.95 * len(links)
    members = defaultdict(list)
    for key, r in got.items():
        members[r.year, r.group_id].append(key)
    for (_, group), own in members.items():
        assert len({whole[x] for x in own}) == 1 and group == min(t for _, t in own)
        assert len(own) >= 2 and all(got[x].size == len(own) for x in own)


def test_a_large_bucket_gives_a_chain_and_not_all_pairs(spark):
    placed = spark.range(3000).selectExpr("2014 AS year", "7L AS bucket", "lpad(id, 5, '0') AS ticker")
    pairs = comovement.neighbours(placed.repartition(6))
    assert 2900 <= pairs.count() <= comovement.NEIGHBOURS * 3000


def test_no_bars(spark):
    bars = spark.createDataFrame([], "bar_id long, ticker string, date date, close double")
    assert comovement.comovement_groups(bars).count() == 0
