"""Test values derived from the Spark session configuration."""

from unittest.mock import patch

import pytest

from forecourt.session import settings, task_heap_mb


def test_task_heap_divides_driver_heap_by_parallelism_in_local_mode(spark):
    heap_mb = spark._jvm.java.lang.Runtime.getRuntime().maxMemory() / 2**20
    assert task_heap_mb(spark) == pytest.approx(
        heap_mb / spark.sparkContext.defaultParallelism, abs=1
    )


@pytest.mark.parametrize(
    "cores, share", [({}, 0), ({"spark.executor.cores": "4"}, 256)]
)
def test_task_heap_divides_default_executor_memory_by_cores_on_cluster(
    spark, cores, share
):
    conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, conf), settings(spark, cores):
        with patch.dict(vars(spark.sparkContext._jsc), isLocal=lambda: False):
            assert task_heap_mb(spark) == share
