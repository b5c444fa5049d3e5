"""Rank grid squares with PageRank (Brin and Page, 1998), using trips as edges.

Each iteration propagates scores along the routes, then redistributes the residual mass uniformly. Both steps are
linear, so the final scores are a weighted sum of the flows after 0, 1, 2, ... hops, starting from one unit per square.
Only the hops process data, and none of them depends on a global aggregation.

Routes are partitioned once by origin tile, and every hop reuses that partitioning. Most trips are short, so each
partition has few destination squares and a hop shuffles little more than one value per square.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.geo import has_route, square_columns, square_id, tile_id
from tripstar.operators.relational import union_all
from tripstar.runtime import cached, materialized, temporary_folder

TILE_SIDE = 32
ROUTES_PER_SHARD = 50_000
ROUTES_PER_TASK = 5_000_000


def location_rank(
    trips: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    routes_per_shard: int = ROUTES_PER_SHARD,
) -> DataFrame:
    """Compute the PageRank score of every origin or destination square. Scores sum to 1.

    Each iteration splits a square's score across its outgoing trips, or across all squares if it is a dangling node.
    """
    routes = (
        trips.filter(has_route())
        .groupBy(
            square_id("origin").cast("int").alias("square"),
            square_id("destination").cast("int").alias("target"),
        )
        .agg(F.count("*").alias("trips"))
    )
    with temporary_folder(trips.sparkSession, "rank") as folder:
        routes = materialized(routes, f"{folder}/routes")
        num_tasks = _choose_task_count(routes, routes_per_shard)
        nodes = materialized(
            _build_square_nodes(routes, num_tasks, routes_per_shard),
            f"{folder}/squares",
        )
        flows = _compute_flows(routes, nodes, num_tasks, iterations, f"{folder}/flows")
        weights = _compute_hop_weights(
            dict(flows.groupBy("hop").agg(F.sum("flow")).collect()), iterations, damping
        )
        scores = flows.groupBy("square").agg(
            F.sum(F.lit(weights)[F.col("hop")] * F.col("flow")).alias("score")
        )
        return materialized(scores).select(
            *square_columns(F.col("square"), "square"), "score"
        )


def _compute_flows(
    routes: DataFrame, nodes: DataFrame, num_tasks: int, iterations: int, folder: str
) -> DataFrame:
    """Write each square's ``flow`` to ``folder`` as Parquet, partitioned by ``hop``, and return the table."""
    initial_flows = nodes.select("square", "shards", F.lit(1.0).alias("flow"))
    initial_flows.write.parquet(f"{folder}/hop=0")
    reader = routes.sparkSession.read.schema(initial_flows.schema)
    with cached(_build_edges(routes, nodes, num_tasks)) as edges:
        edges.count()  # Spark only uses a cache's partitioning once it is materialized.
        for hop in range(iterations):
            _propagate_flow(
                reader.parquet(f"{folder}/hop={hop}"), edges, num_tasks
            ).write.parquet(f"{folder}/hop={hop + 1}")
    return reader.parquet(folder)


def _choose_task_count(routes: DataFrame, routes_per_shard: int) -> int:
    """Choose one task per shard of routes, up to the core count, or more if tasks would exceed ``ROUTES_PER_TASK``."""
    num_routes = routes.count()
    num_cores = routes.sparkSession.sparkContext.defaultParallelism
    return max(
        min(num_routes // routes_per_shard + 1, num_cores),
        math.ceil(num_routes / ROUTES_PER_TASK),
    )


def _build_square_nodes(
    routes: DataFrame, num_tasks: int, routes_per_shard: int
) -> DataFrame:
    """Return each square with its ``departures`` and the number of ``shards`` its tile's routes are split into."""
    tile_route_count = F.sum("routes").over(
        Window.partitionBy(tile_id(F.col("square"), TILE_SIDE))
    )
    num_shards = F.least(
        F.floor(tile_route_count / routes_per_shard) + 1, F.lit(num_tasks)
    ).cast("int")
    return (
        union_all([routes, routes.select(F.col("target").alias("square"))])
        .groupBy("square")
        .agg(F.sum("trips").alias("departures"), F.count("trips").alias("routes"))
        .select("square", "departures", num_shards.alias("shards"))
    )


def _task_for_shard(shard: Column, num_tasks: int) -> Column:
    """Return the task ID for a shard of the tile containing ``square``. A tile's shards map to distinct tasks."""
    return F.pmod(
        F.hash(tile_id(F.col("square"), TILE_SIDE)) + shard.cast("long"),
        F.lit(num_tasks),
    ).cast("int")


def _build_edges(routes: DataFrame, nodes: DataFrame, num_tasks: int) -> DataFrame:
    """Build edges weighted by each route's ``share`` of its origin's trips, partitioned by ``task``."""
    targets = nodes.select(
        F.col("square").alias("target"), F.col("shards").alias("target_shards")
    )
    task = _task_for_shard(F.pmod(F.xxhash64("target"), "shards"), num_tasks).alias(
        "task"
    )
    return (
        routes.join(nodes, "square")
        .join(targets, "target")
        .select(
            task,
            "square",
            "target",
            "target_shards",
            (F.col("trips") / F.col("departures")).alias("share"),
        )
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions("target")
    )


def _propagate_flow(flows: DataFrame, edges: DataFrame, num_tasks: int) -> DataFrame:
    """Propagate each square's ``flow`` one hop along its outgoing edges."""
    outgoing_flows = (
        flows.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .select(
            _task_for_shard(F.col("shard"), num_tasks).alias("task"), "square", "flow"
        )
        .repartitionById(num_tasks, "task")
    )
    return (
        edges.join(outgoing_flows.hint("shuffle_hash"), ["task", "square"])
        .groupBy(F.col("target").alias("square"))
        .agg(
            F.max("target_shards").alias("shards"),
            F.sum(F.col("flow") * F.col("share")).alias("flow"),
        )
    )


def _compute_hop_weights(
    hop_totals: dict[int, float], iterations: int, damping: float
) -> list[float]:
    """Compute each hop's weight in the final scores from the total flow per hop. Hop 0's total is the node count."""
    num_nodes = hop_totals.get(0, 1.0)
    weights = [1 / num_nodes]
    for _ in range(iterations):
        damped_weights = [damping * weight for weight in weights]
        residual_mass = 1 - sum(
            weight * hop_totals.get(hop, 0.0)
            for hop, weight in enumerate(damped_weights, 1)
        )
        weights = [residual_mass / num_nodes, *damped_weights]
    return weights
