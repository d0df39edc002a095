"""Distributed exact median against a brute-force median, and approximate quantile bounds."""

import math
import random
import statistics

from pyspark.sql import functions as F

from paceboard.operators.stats import exact_median


def brute_median(values):
    values = [v for v in values if v is not None]
    return statistics.median(values) if values else None


def test_exact_median_matches_brute_force_with_hot_and_null_groups(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", None, "hot"]:
        n = {"a": 1, "b": 2, None: 7, "hot": 3001}[g]
        for _ in range(n):
            rows.append((g, rng.choice([None, round(rng.uniform(0, 90), 3), 5.0])))
    rows.append(("only_nulls", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", 1.0 / 24).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        m = brute_median([v for k, v in rows if k == g])
        if m is not None:
            expected[g] = m
    assert set(got) == set(expected)
    for g, m in expected.items():
        assert math.isclose(got[g], m, rel_tol=0, abs_tol=1e-9), g


def test_exact_median_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 4), rng.uniform(-5, 5)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g int, v double")
    a = sorted(exact_median(df, ["g"], "v", 0.5).collect())
    b = sorted(exact_median(df.repartition(13), ["g"], "v", 0.5).collect())
    assert a == b


def test_percentile_approx_meets_rank_bound(spark):
    rng = random.Random(11)
    values = [rng.expovariate(0.05) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    est = df.agg(F.percentile_approx("v", [0.5, 0.9], 10000)).first()[0]
    ordered = sorted(values)
    n = len(ordered)
    for q, e in zip([0.5, 0.9], est):
        lo = ordered[max(0, math.ceil((q - 0.01) * n) - 1)]
        hi = ordered[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
        assert lo <= e <= hi
