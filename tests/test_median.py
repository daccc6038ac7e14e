"""Exact weighted median against a brute-force median, with many distinct values."""

from __future__ import annotations

import random
import statistics

from reelstats.operators.genre_stats import weighted_median


def test_weighted_median_brute_force(spark):
    rng = random.Random(5)
    rows = []
    expanded = {}
    for g in ["a", "b", "c", "d"]:
        values = {}
        size = {"a": 1, "b": 2, "c": 500, "d": 3000}[g]
        for _ in range(size):
            v = round(rng.uniform(-3, 9), rng.choice([0, 1, 3]))
            values[v] = values.get(v, 0) + rng.choice([1, 1, 2, 5])
        rows += [(g, v, w) for v, w in values.items()]
        expanded[g] = [v for v, w in values.items() for _ in range(w)]
    # A zero-weight row must not count.
    rows.append(("a", 100.0, 0))
    hist = spark.createDataFrame(rows, "g string, v double, w bigint").repartition(7)
    got = {r.g: (r._n, r.median) for r in weighted_median(hist, "g", "v", "w").collect()}
    want = {g: (len(vals), statistics.median(vals)) for g, vals in expanded.items()}
    assert set(got) == set(want)
    for g, (n, m) in want.items():
        assert got[g][0] == n
        assert abs(got[g][1] - m) < 1e-12


def test_weighted_quantiles_brute_force(spark):
    import math

    from reelstats.operators.genre_stats import weighted_quantiles

    rng = random.Random(9)
    rows, expanded = [], {}
    for g, size in (("x", 1), ("y", 7), ("z", 2500)):
        values = {}
        for _ in range(size):
            v = round(rng.uniform(0, 5), rng.choice([1, 2]))
            values[v] = values.get(v, 0) + rng.choice([1, 3])
        rows += [(g, v, w) for v, w in values.items()]
        expanded[g] = sorted(v for v, w in values.items() for _ in range(w))
    hist = spark.createDataFrame(rows, "g string, v double, w bigint").repartition(5)
    qs = {"p25": 0.25, "p50": 0.5, "p90": 0.9}
    got = {r.g: r for r in weighted_quantiles(hist, "g", "v", "w", qs).collect()}
    for g, vals in expanded.items():
        n = len(vals)
        assert got[g]._n == n
        for name, q in qs.items():
            assert getattr(got[g], name) == vals[max(math.ceil(q * n) - 1, 0)]
