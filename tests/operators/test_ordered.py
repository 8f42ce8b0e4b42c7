import random

import numpy as np
import pytest

from reelscore.operators.ordered import (
    asof_join,
    exact_quantiles,
    add_row_number,
    prefix_scan_by_group,
)
from tests.support import assert_same_rows, at, make_df

pytestmark = pytest.mark.usefixtures("cluster_like")

# The hot key spans several of the eight range partitions.
KEYS = ["hot"] * 6 + ["a", "b", "z", None]


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(1).sample(range(-500, 500), 300)
    numbered_df = add_row_number(
        make_df(spark, "v int", [(v,) for v in values]).repartition(5),
        ["v"],
        "n",
        start=10,
    )
    assert_same_rows(numbered_df, [(v, n) for n, v in enumerate(sorted(values), 10)])


def test_prefix_scan_by_group_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(KEYS), t, rng.randint(0, 5), t if rng.random() < 0.02 else None)
        for t in range(400)
    ]
    expected = []
    for key, t, amount, mark in rows:
        group = [row for row in rows if row[0] == key]
        preceding = [row for row in group if row[1] < t]
        marks = [None] + [row[3] for row in preceding if row[3] is not None]
        expected.append(
            (
                key,
                t,
                amount,
                mark,
                sum(r[2] for r in preceding),
                sum(r[2] for r in group),
                marks[-1],
            )
        )
    df = make_df(spark, "key string, t int, amount int, mark int", rows)
    assert_same_rows(
        prefix_scan_by_group(df, ["key"], ["t"], sums=["amount"], carried=["mark"]),
        expected,
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force(spark, forward):
    rng = random.Random(3)
    left = [(i, rng.choice(KEYS), at(minutes=rng.randint(0, 40))) for i in range(200)]
    right = [
        (i - 30, rng.choice(KEYS), at(minutes=rng.randint(5, 35))) for i in range(60)
    ]
    expected = []
    for left_id, key, time in left:
        candidates = [
            (t, i)
            for i, k, t in right
            if key and k == key and (t >= time if forward else t <= time)
        ]
        expected.append(
            (left_id, (min if forward else max)(candidates, default=(None, None))[1])
        )
    joined_df = asof_join(
        make_df(spark, "left_id int, key string, asked timestamp", left),
        make_df(spark, "right_id int, key string, seen timestamp", right),
        *("key", "asked", "seen", "right_id", forward),
    )
    assert_same_rows(joined_df.select("left_id", "right_id"), expected)


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(4)
    rows = [(rng.choice(KEYS), rng.randint(0, 60) / 4) for _ in range(500)] + [
        ("one", 3.0),
        ("one", None),
    ]
    expected = []
    for key in {key for key, _ in rows}:
        values = [v for k, v in rows if k == key and v is not None]
        expected.append(
            (
                key,
                len(values),
                float(np.mean(values)),
                *np.quantile(values, [0, 0.33, 1]).tolist(),
            )
        )
    quantiles_df = exact_quantiles(
        make_df(spark, "key string, v double", rows),
        ["key"],
        "v",
        {"a": 0, "b": 0.33, "c": 1},
    )
    assert_same_rows(quantiles_df, expected)
