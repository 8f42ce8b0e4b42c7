import threading

import pytest

from reelscore.concurrency import run_concurrently
from reelscore.session import SHUFFLE_PARTITIONS, limit_state_partitions


def test_state_partition_limit_applies_only_within_context(spark, settings):
    settings({SHUFFLE_PARTITIONS: "5000"})
    with limit_state_partitions(spark):
        assert (
            int(spark.conf.get(SHUFFLE_PARTITIONS))
            == spark.sparkContext.defaultParallelism
        )
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "5000"


def test_actions_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert run_concurrently(
        spark, lambda: (barrier.wait(), "a")[1], lambda: (barrier.wait(), "b")[1]
    ) == ["a", "b"]


def test_failed_action_propagates_exception(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
