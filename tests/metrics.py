"""Collect stage and task metrics from the Spark status store."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import SparkSession


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter[str]]:
    """Yield a counter that is populated on exit with metrics for the stages run inside the block.

    ``read``, ``written`` and ``shuffled`` count input, output and shuffle write rows. ``most_in_a_task`` is the
    maximum number of shuffle rows read by one task. ``shuffled_bytes`` is the size of the shuffled rows on disk.
    """
    jvm_context = spark.sparkContext._jsc.sc()

    def to_java_list(scala_sequence):
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_sequence)

    def list_stages_newest_first():
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return to_java_list(
            jvm_context.statusStore().stageList(None, False, False, no_quantiles, None)
        )

    baseline_stage_id = next(
        (stage.stageId() for stage in list_stages_newest_first()), -1
    )
    metrics = Counter()
    yield metrics
    for stage in takewhile(
        lambda stage: stage.stageId() > baseline_stage_id, list_stages_newest_first()
    ):
        metrics.update(
            read=stage.inputRecords(),
            written=stage.outputRecords(),
            shuffled=stage.shuffleWriteRecords(),
        )
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())
        if stage.shuffleReadRecords() > metrics["most_in_a_task"]:
            for task in to_java_list(
                jvm_context.statusStore().taskList(
                    stage.stageId(), stage.attemptId(), 10_000
                )
            ):
                records_read = (
                    task.taskMetrics().get().shuffleReadMetrics().recordsRead()
                )
                metrics["most_in_a_task"] = max(metrics["most_in_a_task"], records_read)
