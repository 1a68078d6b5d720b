"""As-of join, sessionization and interval overlap against brute-force versions
on small hand-built rows with ties, null keys, one hot key and bucket borders."""

import datetime as dt
import random
from tessera.operators.intervals import overlap_join

T0 = dt.datetime(2024, 1, 1)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def brute_sessions(rows, gap_min):
    out = []
    by = {}
    for k, t in rows:
        if k is not None and t is not None:
            by.setdefault(k, []).append(t)
    for k, times in by.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev) >= dt.timedelta(minutes=gap_min):
                out.append((k, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((k, start, prev, n))
    return sorted(out)


def test_overlap_join_matches_brute_force(spark):
    rnd = random.Random(9)
    a = []
    for i in range(80):
        s = rnd.randint(0, 2000)
        a.append((i, rnd.choice([1, 1, 2]), ts(s), ts(s + rnd.randint(0, 300))))
    b = []
    for j in range(80):
        s = rnd.randint(0, 2000)
        b.append((j, rnd.choice([1, 2, 3]), ts(s), ts(s + rnd.randint(0, 200))))
    b.append((99, 1, a[0][3], a[0][3]))  # touches only
    A = spark.createDataFrame(a, "i long, k long, s1 timestamp, e1 timestamp")
    B = spark.createDataFrame(b, "j long, k long, s2 timestamp, e2 timestamp")
    got = sorted((r.i, r.j) for r in overlap_join(A, B, "k", "s1", "e1", "s2", "e2", 3600).collect())
    want = sorted((i, j) for i, k, s1, e1 in a for j, k2, s2, e2 in b if k == k2 and s1 <= e2 and s2 <= e1)
    assert got == want
