"""The as-of join against a plain search, on small made-up time lines."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from mirrorline.operators.asof import asof_join

T0 = datetime(2025, 1, 1)


def test_asof_join_equals_plain_search(spark):
    rng = random.Random(5)

    def at():
        return T0 + timedelta(minutes=30 * rng.randrange(60))

    # Few distinct times, so that facts and versions often meet at the same instant.
    versions = [(rng.choice([1, 1, 2, 3]), at(), n, f"v{n}") for n in range(60)]
    versions += versions[:10] + [(None, T0, 900, "no key"), (4, None, 901, "no time")]
    facts = [(n, rng.choice([1, 1, 1, 2, 3, 4, 5]), at()) for n in range(200)] + [(900, None, T0), (901, 1, None)]
    facts += facts[:5]

    def expected(key, time):
        if key is None or time is None:
            return None
        found = [(v[1], v[2], v[3]) for v in versions if v[0] == key and v[1] is not None and v[1] <= time]
        return max(found)[2] if found else None

    f = spark.createDataFrame(facts, "fact int, key int, made timestamp")
    v = spark.createDataFrame(versions, "key int, since timestamp, no int, label string")
    for seconds in (3600, 7 * 86400):
        out = asof_join(f, v, "key", "made", "key", ("since", "no"), seconds).collect()
        got = sorted((r["fact"], r["version"]["label"] if r["version"] else None) for r in out)
        assert got == sorted((n, expected(k, t)) for n, k, t in facts)


def test_asof_join_without_rows(spark):
    f = spark.createDataFrame([(1, 1, T0)], "fact int, key int, made timestamp")
    v = spark.createDataFrame([], "key int, since timestamp, no int")
    assert asof_join(f, v, "key", "made", "key", ("since", "no")).collect()[0]["version"] is None
    assert asof_join(f.limit(0), v, "key", "made", "key", ("since", "no")).count() == 0
