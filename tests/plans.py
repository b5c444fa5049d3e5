"""Helpers for inspecting DataFrame physical plans."""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def get_initial_plan(df: DataFrame) -> str:
    """Return the physical plan before execution, as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df: DataFrame) -> JavaObject:
    """Execute the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return plan


def iter_plan_nodes(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield every operator in a plan, including those inside AQE query stages."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from iter_plan_nodes(plan.plan())
    children = plan.children()
    for index in range(children.size()):
        yield from iter_plan_nodes(children.apply(index))


def get_shuffle_partition_sizes(plan: JavaObject) -> list[list[int]]:
    """Return the partition sizes in bytes for each shuffle in a plan from ``get_executed_plan``."""
    map_stats = [
        node.mapStats()
        for node in iter_plan_nodes(plan)
        if node.nodeName() == "ShuffleQueryStage"
    ]
    return [
        list(stats.get().bytesByPartitionId())
        for stats in map_stats
        if stats.isDefined()
    ]


def get_scanned_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns read by the plan's file scans."""
    scans = [
        node
        for node in iter_plan_nodes(df._jdf.queryExecution().executedPlan())
        if re.match("Scan ", node.nodeName())
    ]
    return {name for scan in scans for name in scan.requiredSchema().fieldNames()}
