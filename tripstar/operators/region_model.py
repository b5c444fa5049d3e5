"""Predicts a trip's region from its origin coordinates.

The model stores the most frequent region per cell in several nested grids, and each trip uses the finest cell that has
a prediction. A sub-degree cell is kept only if it significantly outperforms its one-degree cell on a holdout split of
the training trips. This gives dense areas a high resolution without overfitting to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.geo import is_valid_point
from tripstar.functions.labels import normalize_label
from tripstar.operators.relational import aggregate_for_skew_join
from tripstar.runtime import materialized

_STEPS_PER_DEGREE = 32

# Cell size in degrees for each grid, from finest to coarsest. The last grid is a single cell.
GRID_SIZES = (1 / 32, 1 / 8, 1, 8, 512)

_DEGREE_LEVEL = GRID_SIZES.index(1)
_CELL_KEY = ["level", "cell_y", "cell_x"]
# Significance threshold: the lead, in standard deviations, that a finer prediction must exceed on the holdout trips.
_MIN_VOTE_MARGIN = 2


def _with_origin_cell(trips: DataFrame) -> DataFrame:
    """Filter to trips with a valid origin and add its finest-grid cell indices ``y``, ``x``, offset to be positive."""
    y, x = (
        F.floor(F.col(name) * _STEPS_PER_DEGREE) + 256 * _STEPS_PER_DEGREE
        for name in ("origin_lat", "origin_lon")
    )
    return trips.filter(is_valid_point("origin")).withColumns({"y": y, "x": x})


def _explode_grid_levels(cells: DataFrame) -> DataFrame:
    enclosing_cells = [
        F.struct(
            F.lit(level).alias("level"),
            F.floor(F.col("y") / (cell_size * _STEPS_PER_DEGREE)).alias("cell_y"),
            F.floor(F.col("x") / (cell_size * _STEPS_PER_DEGREE)).alias("cell_x"),
        )
        for level, cell_size in enumerate(GRID_SIZES)
    ]
    return cells.select("*", F.inline(F.array(*enclosing_cells)))


def fit(trips: DataFrame) -> DataFrame:
    """Fit the model and return it as a table of ``predicted_region`` per ``level``, ``cell_y`` and ``cell_x``."""
    is_holdout = F.xxhash64("origin_lat", "origin_lon") % 2 == 0
    labelled_trips = _with_origin_cell(trips).filter(F.col("region").isNotNull())
    origin_counts = labelled_trips.groupBy(
        "y", "x", normalize_label("region").alias("region")
    ).agg(F.count("*").alias("votes"), F.count_if(is_holdout).alias("held_back"))
    degree_cell = [
        F.floor(F.min(axis) / _STEPS_PER_DEGREE).alias(f"degree_{axis}")
        for axis in ("y", "x")
    ]
    by_cell = _explode_grid_levels(origin_counts).groupBy(*_CELL_KEY, "region")
    votes = materialized(
        by_cell.agg(
            F.sum("votes").alias("votes"),
            F.sum("held_back").alias("held_back"),
            *degree_cell,
        )
    )

    def top_region_value(col_name: str, score: Column) -> Column:
        return F.min_by(col_name, F.struct(-score, "region"))

    level = F.col("level")
    top_region = top_region_value("region", F.col("votes")).alias("predicted_region")
    coarse_cells = aggregate_for_skew_join(
        votes.filter(level >= _DEGREE_LEVEL), _CELL_KEY, top_region
    )
    defaults = (
        coarse_cells.filter(level == _DEGREE_LEVEL)
        .drop("level")
        .toDF("degree_y", "degree_x", "default")
    )
    train_votes = F.col("votes") - F.col("held_back")
    wins = top_region_value("held_back", train_votes)
    losses = F.sum(
        F.when(F.col("region") == F.col("default"), F.col("held_back")).otherwise(0)
    )
    fine_cells = aggregate_for_skew_join(
        votes.filter(level < _DEGREE_LEVEL).join(defaults, ["degree_y", "degree_x"]),
        _CELL_KEY,
        top_region_value("region", train_votes).alias("predicted_region"),
        (wins - losses > _MIN_VOTE_MARGIN * F.sqrt(wins + losses)).alias("proven"),
    )
    return coarse_cells.unionByName(fine_cells.filter("proven").drop("proven"))


def predict(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Return trips with a valid origin, adding ``predicted_region``. Each distinct origin cell is looked up once."""
    valid_trips = _with_origin_cell(trips)
    candidates = _explode_grid_levels(valid_trips.select("y", "x").distinct()).join(
        model, _CELL_KEY
    )
    predictions = candidates.groupBy("y", "x").agg(
        F.min_by("predicted_region", "level").alias("predicted_region")
    )
    return valid_trips.join(materialized(predictions), ["y", "x"], "left").drop(
        "y", "x"
    )


def infer_missing_region(trips: DataFrame) -> DataFrame:
    """Predict regions for trips with a null region and for the latest batch, which is held out to measure accuracy."""
    latest_batch_id = trips.agg(F.max("batch_id")).first()[0]
    is_holdout = F.col("batch_id") == F.lit(latest_batch_id)
    predictions = predict(
        trips.filter(is_holdout | F.col("region").isNull()),
        fit(trips.filter(~is_holdout)),
    )
    region = normalize_label("region").alias("region")
    return predictions.select(
        "batch_id", "origin_lat", "origin_lon", region, "predicted_region"
    )
