"""Clusters adjacent high-traffic grid squares into areas using connected components.

Label propagation needs more iterations as an area's diameter grows. Tiling the grid gives a fixed number of passes:
components are first found within small tiles, then merged across their borders within large tiles, and finally across
the borders of the large tiles. After the first level only border squares are processed, so each task handles fewer than
a million squares regardless of the data.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.geo import is_valid_point, square_columns, square_id
from tripstar.runtime import materialized

# Tile side lengths in squares. Each is a multiple of the previous one, and the last covers the globe.
TILE_SIDES = (256, 4096, 65536)

# (dy, dx) offsets for four of the eight neighbours. Adjacency is symmetric, so the other four are redundant.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
_WORLD_TILE_SIDE = TILE_SIDES[-1]
_AXES = ("square_y", "square_x")


def hotspot_areas(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return each destination square with at least ``min_trips`` trips, plus its area's minimum square and totals."""
    squares = materialized(
        trips.filter(is_valid_point("destination"))
        .groupBy(square_id("destination").alias("area"))
        .agg(F.count("*").alias("trips"))
        .filter(F.col("trips") >= min_trips)
        .select(*square_columns(F.col("area"), "square"), "trips", "area")
    )
    for prev_side, side in zip((1, *TILE_SIDES), TILE_SIDES):
        merges = materialized(
            _merge_within_tiles(squares.filter(_is_on_border(prev_side)), side)
        )
        squares = (
            squares.join(merges, "area", "left")
            .withColumn("area", F.coalesce("joins", "area"))
            .drop("joins")
        )

    totals = squares.groupBy("area").agg(
        F.count("*").alias("area_squares"), F.sum("trips").alias("area_trips")
    )
    return squares.join(materialized(totals), "area").select(
        *_AXES,
        "trips",
        *square_columns(F.col("area"), "area"),
        "area_squares",
        "area_trips",
    )


def _is_on_border(tile_side: int) -> Column:
    on_border_row, on_border_column = (
        F.pmod(axis, F.lit(tile_side)).isin(0, tile_side - 1) for axis in _AXES
    )
    return on_border_row | on_border_column


def _merge_within_tiles(squares: DataFrame, tile_side: int) -> DataFrame:
    """Map each ``area`` to the minimum area ID connected to it within a tile (``joins``), omitting unchanged areas."""

    def merge_tile(tile: pa.Table) -> pa.Table:
        y, x, area = (
            column.to_numpy()
            for column in tile.sort_by([(axis, "ascending") for axis in _AXES]).columns
        )
        positions = y.astype(np.int64) * _WORLD_TILE_SIDE + x
        area_ids, area_idx = np.unique(area, return_inverse=True)

        neighbours = positions[:, None] + [
            dy * _WORLD_TILE_SIDE + dx for dy, dx in _NEIGHBOUR_OFFSETS
        ]
        neighbour_idx = np.searchsorted(positions, neighbours).clip(
            max=len(positions) - 1
        )
        has_neighbour = positions[neighbour_idx] == neighbours
        src = area_idx[has_neighbour.nonzero()[0]]
        dst = area_idx[neighbour_idx[has_neighbour]]

        # Vectorized union-find over all edges: attach larger roots to smaller ones, then apply full path compression.
        root = np.arange(len(area_ids))
        while (is_unmerged := root[src] != root[dst]).any():
            src = root[src[is_unmerged]]
            dst = root[dst[is_unmerged]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root != root[root]).any():
                root = root[root]
        is_remapped = area_ids[root] != area_ids
        return pa.table(
            {"area": area_ids[is_remapped], "joins": area_ids[root][is_remapped]}
        )

    tile_keys = [
        F.floor((F.col(axis) + _WORLD_TILE_SIDE // 2) / tile_side) for axis in _AXES
    ]
    return (
        squares.select(*_AXES, "area")
        .groupBy(*tile_keys)
        .applyInArrow(merge_tile, "area bigint, joins bigint")
    )
