"""Funnel features on random journeys, against a direct position-by-position computation.

The journeys are made up for the test: a small alphabet of codes (home, search,
listings, item views in several categories, small category-0 ids, checkouts)
with many events sharing a second, so ties, collisions and repeat purchases are
frequent.
"""

import random

import pytest

from clickfunnel.operators.funnel import funnel_features, purchase_events
from clickfunnel.operators.journeys import event_seconds

PAID = 10_000_000
ITEMS = [7, 500, 1001, 200001, 333333]
CODES = (
    [0, 1, 2, 1_000_000, 2_000_000, 10_000_000]
    + [c * 1_000_000 + i for i in ITEMS for c in (0, 1, 3)]
    + [PAID + i for i in ITEMS]
)


def _view_cat(code):
    return (code - 1) // 1_000_000 if 1000 < code <= PAID else None


def _view_item(code):
    k = code % 1_000_000
    return k if 1000 < code < PAID and k != 0 else None


def brute_force(events):
    """Per visitor-day features straight from the definitions, over journey positions."""
    journey = sorted(events)  # (t, code) order; equal pairs are interchangeable
    codes = [c for _, c in journey]
    buys = [(pos, c - PAID) for pos, c in enumerate(codes) if c > PAID]
    first = {}
    for pos, p in buys:
        first.setdefault(p, pos)

    def views(p):
        return [pos for pos, c in enumerate(codes) if c <= PAID and c % 1_000_000 == p]

    def category(p):
        v = views(p)
        return codes[v[0]] // 1_000_000 if v else -1

    per_buy = []
    for pos, p in buys:
        f = first[p]
        cat = category(p)
        prev = max((q for q, _ in buys if q < f), default=-1)
        per_buy.append(
            (
                pos + 1,
                p,
                cat,
                sum(1 for q in views(p) if q < f),
                len(views(p)),
                0 if cat < 0 else sum(1 for q, c in enumerate(codes) if q < f and _view_cat(c) == cat),
                0 if cat < 0 else sum(1 for c in codes if _view_cat(c) == cat),
                sum(1 for q, c in enumerate(codes) if prev < q < f and _view_cat(c) is not None),
            )
        )
    item_counts = {}
    cat_counts = {}
    for c in codes:
        if _view_item(c) is not None:
            item_counts[_view_item(c)] = item_counts.get(_view_item(c), 0) + 1
        if _view_cat(c) is not None:
            cat_counts[_view_cat(c)] = cat_counts.get(_view_cat(c), 0) + 1
    max_view = max(item_counts.values(), default=0)
    max_cat = max(cat_counts.values(), default=0)

    def mean(i):
        return sum(b[i] for b in per_buy) / len(per_buy) if per_buy else 0.0

    features = {
        "avgCountItemViewBeforePaid": mean(3),
        "avgCountItemViewTotal": mean(4),
        "avgCountCatViewBeforePaid": mean(5),
        "avgCountCatViewTotal": mean(6),
        "avgCountAllViewBeforePaid": mean(7),
        "maxViewCount": max_view,
        "maxCatCnt": max_cat,
        "isMaxView": any(b[4] == max_view for b in per_buy),
        "isMaxCat": any(b[6] == max_cat for b in per_buy),
    }
    return features, per_buy


@pytest.fixture(scope="module")
def journeys():
    rng = random.Random(20260302)
    out = {}
    for v in range(300):
        n = rng.randint(1, 25)
        out[f"v{v}"] = [(rng.randint(0, 6), rng.choice(CODES)) for _ in range(n)]
    return out


def test_random_journeys_match_direct_computation(spark, journeys):
    rows = [("2026-03-02", g, t, c, 1, 1) for g, evs in journeys.items() for t, c in evs]
    events = spark.createDataFrame(rows, "day string, guid string, sec bigint, code int, tos int, tor int")
    seconds = event_seconds(events.repartition(5))
    got = {r["guid"]: r.asDict() for r in funnel_features(seconds).collect()}
    buys = {}
    for r in purchase_events(seconds).collect():
        buys.setdefault(r["guid"], []).append(
            (r["seq"], r["item"], r["category"], r["viewsBefore"], r["viewsTotal"], r["catViewsBefore"],
             r["catViewsTotal"], r["allViewsBefore"])
        )
    for guid, evs in journeys.items():
        expected, per_buy = brute_force(evs)
        for name, value in expected.items():
            assert got[guid][name] == pytest.approx(value), (guid, name)
        # Positions of repeated identical checkouts are interchangeable; compare as multisets.
        assert sorted(buys.get(guid, [])) == sorted(per_buy), guid
