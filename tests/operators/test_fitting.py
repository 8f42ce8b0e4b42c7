import random

import numpy as np
import pytest

from reelscore.operators.fitting import fit_linear_regression, single, summary_stats
from tests.support import assert_same_rows, make_df


def test_fit_from_summary_stats_matches_numpy_with_large_offset(spark):
    rng = random.Random(1)
    rows = [
        (1, 1e8 + x, x + rng.gauss(0, 5))
        for x in range(40)
        for _ in range(rng.randint(1, 6))
    ]
    summary_df = (
        make_df(spark, "key int, x double, y double", rows)
        .groupBy("key", "x")
        .agg(summary_stats("y").alias("y"))
    )
    fit = fit_linear_regression(summary_df, ["key"], "x", "y").first()

    x = np.array([row[1] - 1e8 for row in rows])
    y = np.array([row[2] for row in rows])
    slope, intercept = np.polyfit(x, y, 1)
    expected = (
        1,
        len(rows),
        x.std(ddof=1),
        y.std(ddof=1),
        np.corrcoef(x, y)[0, 1],
        slope,
        intercept - slope * 1e8,
    )
    assert tuple(fit) == pytest.approx(expected, rel=1e-7)


def test_zero_variance_returns_null_instead_of_raising(spark):
    rows = [("one", 1.0, 2.0), ("none", None, 1.0), ("none", 1.0, None)]
    rows += [("flat x", 0.1, y) for y in (1.0, 2.0, 3.0)] + [
        ("flat y", x, 0.1) for x in (1.0, 2.0, 3.0)
    ]
    fit_df = fit_linear_regression(
        make_df(spark, "key string, x double, y double", rows).repartition(3),
        ["key"],
        "x",
        single("y"),
    )
    expected = [
        ("one", 1, None, None, None, None, None),
        ("flat x", 3, 0.0, 1.0, None, None, None),
        ("flat y", 3, 1.0, 0.0, None, 0.0, 0.1),
    ]
    assert_same_rows(fit_df, expected)
