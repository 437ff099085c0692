"""Streamed sessions of made-up views, against sessions split in one pass after each batch."""

import random

from clickfunnel.streaming import sessions

PAUSE, BUY = 1_800_000, 10_200_005


def direct(views, closed_before=None):
    found = []
    for guid in {guid for guid, _, _ in views}:
        own = sorted((t, code) for name, t, code in views if name == guid)
        starts = [i for i in range(len(own)) if i == 0 or own[i][0] - own[i - 1][0] > PAUSE]
        for start, end in zip(starts, [*starts[1:], len(own)], strict=True):
            part = own[start:end]
            if closed_before is None or part[-1][0] + PAUSE < closed_before:
                kinds = [{0: "other", 1: "home", BUY: "checkout"}[code] for code in (part[0][1], part[-1][1])]
                found.append((guid, part[0][0], part[-1][0], len(part), sum(code == BUY for _, code in part), *kinds))
    return sorted(found)


def test_late_views_extend_and_join_sessions(spark, scratch):
    rng = random.Random(2)
    views = [(rng.choice("abcd"), rng.randrange(200) * PAUSE // 2, rng.choice([0, 1, BUY])) for _ in range(240)]
    views.sort(key=lambda view: view[1] + rng.random() * 40 * PAUSE)  # some come very late
    views += views[:5]
    for batch, at in enumerate(range(0, len(views), 49)):
        part = spark.createDataFrame(views[at : at + 49], "guid string, t long, code int")
        for _ in range(2 if batch == 2 else 1):  # a batch that runs again changes nothing
            sessions.process_batch(part, batch, scratch)
        seen = views[: at + 49]
        assert sorted(map(tuple, sessions.current_sessions(spark, scratch).collect())) == direct(seen)
        assert sorted(map(tuple, sessions.closed_sessions(spark, scratch).collect())) == direct(seen, max(t for _, t, _ in seen))
    sessions.process_batch(part.limit(0), 9, scratch)
    assert sessions.current_sessions(spark, scratch).count() == len(direct(views))
