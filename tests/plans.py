"""Helpers for inspecting Spark physical plans and execution metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def iter_executed_nodes(df: DataFrame) -> Iterator[JavaObject]:
    """Yield the operators in a collected DataFrame's final physical plan, from the root to the scans."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            yield node
            stack.extend(
                node.children().apply(index) for index in range(node.children().size())
            )


def get_metric(node: JavaObject, metric_name: str) -> int:
    return node.metrics().apply(metric_name).value()


def sum_scan_metric(df: DataFrame, column: str, metric_name: str) -> int:
    """Sum a metric across the Parquet scans that read the given column."""
    scans = (
        node
        for node in iter_executed_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(
        get_metric(scan, metric_name)
        for scan in scans
        if column in scan.requiredSchema().fieldNames()
    )


def get_stage_row_counts(
    spark: SparkSession, action: Callable[[], object]
) -> list[tuple[int, int]]:
    """Run the action and return (input records, shuffle write records) for each stage of its jobs."""
    return [
        (stage.inputRecords(), stage.shuffleWriteRecords())
        for stage in get_stage_metrics(spark, action)
    ]


def get_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[JavaObject]:
    """Run the action and return the aggregated metrics for each stage of its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = []
    for stage_id in stage_ids:
        # In a long session, the status store evicts skipped stages at once, but completed ones only after 1,000 more.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    return stages
