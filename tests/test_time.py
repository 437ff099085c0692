"""Lenient event-time parsing (UTC)."""

from clickfunnel.operators.events import normalize_event_time

CASES = [
    ("2016-07-07 10:00:00", 1467885600000),
    ("2016-07-07 10:00:00.123", 1467885600000),
    ("2016-7-7 1:2:3", 1467853323000),
    ("junk", 0),
    ("", 0),
    (None, 0),
    ("null", 0),
    ("2026-13-01 00:00:00", 1798761600000),
    ("2026-03-00 00:00:00", 1772236800000),
    ("2026-03-04 07:05:60", 1772607960000),
    ("2026-03-04 07:05:09\r", 1772607909000),
    ("2026-03-04T07:05:09", 0),
    ("12345678901-01-01 00:00:00", 0),
    ("2026-03-04 07:05:0000000009", 1772607909000),
    ("999999-01-01 00:00:00", 31494753244800000),
    ("292278993-12-31 23:59:59", 9223372017129599000),
    ("292278995-01-01 00:00:00", 0),
    ("1970-01-01 00:00:9223372036854775", 9223372036854775000),
    ("1970-01-01 00:00:9223372036854776", 0),
    ("2026-03-04 07:05:99999999999999999999", 0),
]


def test_epoch_millis(spark):
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, dt string")
    out = {r["i"]: r for r in normalize_event_time(rows).collect()}
    for i, (text, expected) in enumerate(CASES):
        assert out[i]["ms"] == expected, text
        assert out[i]["sec"] == expected // 1000, text
        assert out[i]["minute"] == expected // 60000, text
