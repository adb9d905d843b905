"""Test that results are unchanged by repeated loss of executor data."""

import threading
from contextlib import contextmanager

import pytest

from tests.comparison import assert_same_rows
from tillwatch import plans


@contextmanager
def losing_executor_data(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_executor_data():
        # Back off exponentially so the job can finish even on a slow machine.
        delay = 0.5
        while not stop_event.wait(delay := delay * 1.25):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)

    fault_injector = threading.Thread(target=drop_executor_data)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize("run", [plans.linked_merchants])
def test_results_are_unchanged_by_executor_loss(spark, awkward, as_if_large, run):
    expected = run(spark, awkward).collect()
    with losing_executor_data(spark):
        assert_same_rows(run(spark, awkward).collect(), expected)
