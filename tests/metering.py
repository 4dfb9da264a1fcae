"""Measure the rows read and shuffled by the Spark jobs in a ``with`` block."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0


def _next_stage_id(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().nextStageId()


@contextmanager
def metered(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics summed over all stages run in the block. They are populated on exit."""
    metrics = JobMetrics()
    first_stage_id = _next_stage_id(spark)
    yield metrics
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, _next_stage_id(spark)):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage.inputRecords()
            metrics.rows_shuffled += stage.shuffleWriteRecords()
