"""Campaign removal effects against a chain that is solved anew without each campaign. All visits are made up."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickfunnel.plans.attribution import campaign_removal_effect

SCHEMA = "guid string, t long, code int, utm_source string, utm_medium string, utm_campaign string"
HOME, BUY = 1, 10_200_005


def direct(rows):
    """``{campaign: (paths, effect, credit)}`` by following every visitor's rows one after another."""
    visitors, steps, containing = defaultdict(list), Counter(), Counter()
    for guid, t, code, *tags in rows:
        visitors[guid].append((t, code, [(tag is not None, tag or "") for tag in tags], tuple(tags)))
    for events in visitors.values():
        path = []
        for _, code, _, tags in [*sorted(events), (0, None, None, (None,) * 3)]:
            path += [tags] if any(tag is not None for tag in tags) else []
            if code is None or code > 10_000_000:
                if path:
                    whole = ["start", *path, "lost" if code is None else "purchase"]
                    steps.update(zip(whole, whole[1:]))
                    containing.update(set(path))
                path = []
    states = ["start", *containing]

    def reached(removed=None):
        chain, goal = np.eye(len(states)), np.zeros(len(states))
        for i, origin in enumerate(states):
            leaving = sum(n for (a, _), n in steps.items() if a == origin)
            for (a, b), n in steps.items():
                if a == origin and b == "purchase":
                    goal[i] += n / leaving
                elif a == origin and b != "lost" and b != removed:
                    chain[i, states.index(b)] -= n / leaving
        return np.linalg.solve(chain, goal)[0]

    bought = sum(n for (_, b), n in steps.items() if b == "purchase")
    effects = {c: 1 - reached(c) / reached() if bought else 0.0 for c in containing}
    return {c: (containing[c], effects[c], bought * effects[c] / (sum(effects.values()) or 1)) for c in containing}


def found(spark, rows):
    return {tuple(r)[:3]: tuple(r)[3:] for r in campaign_removal_effect(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_effects_equal_a_chain_without_the_campaign(spark):
    rng = random.Random(4)
    tags = [("ads", "cpc", None), ("ads", None, "x"), (None, None, 'q"é'), ("mail", "m", "c"), ("", None, None), (None, None, None)]
    rows = [(f"g{rng.randrange(25)}", rng.randrange(12) * 1_200_000, rng.choice((HOME, HOME, BUY)), *rng.choice(tags)) for _ in range(300)]
    rows += rows[:60]  # repeated rows count
    expected, result = direct(rows), found(spark, rows)
    assert result.keys() == expected.keys() and len(expected) == 5
    for campaign, values in expected.items():
        assert result[campaign] == pytest.approx(values)


def test_without_purchases_or_campaigns(spark):
    assert found(spark, [("a", 1, HOME, "ads", None, None), ("b", 1, BUY, None, None, None)]) == {("ads", None, None): (1, 0.0, 0.0)}
    assert found(spark, [("b", 1, BUY, None, None, None)]) == {}
