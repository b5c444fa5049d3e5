"""Tests for operators without reference SQL, checked against brute-force results or documented error bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_trip, make_trips_df
from tests.comparing import assert_close_rows, count_rows
from tests.plans import get_executed_plan, iter_plan_nodes
from tripstar.operators import (
    estimates,
    flow_rank,
    forecast,
    hotspots,
    region_model,
    sampling,
    zones,
)
from tripstar.queries.inputs import table
from tripstar.runtime import create_small_df
from tripstar.schemas import FACT_SCHEMA


@pytest.fixture(params=["medium", "odd"])
def trips(request, spark, data_dirs):
    return table(spark, data_dirs[request.param], "trips")


def get_valid_point(row, endpoint):
    lat = row[f"{endpoint}_lat"]
    lon = row[f"{endpoint}_lon"]
    is_valid = (
        None not in (lat, lon)
        and abs(lat) <= 90
        and abs(lon) <= 180
        and (lat, lon) != (0, 0)
    )
    return (lat, lon) if is_valid else None


def square(row, endpoint):
    return get_valid_point(row, endpoint) and tuple(
        math.floor(degrees * 100) for degrees in get_valid_point(row, endpoint)
    )


def route(row):
    return (
        square(row, "origin")
        and square(row, "destination")
        and (square(row, "origin"), square(row, "destination"))
    )


def lower(label):
    return label and label.lower()


def flood_fill(trips_df):
    counts = Counter(
        filter(None, (square(row, "destination") for row in trips_df.collect()))
    )
    unvisited = {cell for cell, count in counts.items() if count >= 3}
    while unvisited:
        component = [unvisited.pop()]
        for y, x in component:
            neighbors = {
                (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            } & unvisited
            unvisited -= neighbors
            component.extend(neighbors)
        summary = (
            *min(component),
            len(component),
            sum(counts[cell] for cell in component),
        )
        yield from ((*cell, counts[cell], *summary) for cell in component)


def test_hotspot_areas_match_flood_fill(trips):
    assert count_rows(hotspots.hotspot_areas(trips)) == count_rows(flood_fill(trips))


def test_hotspot_areas_cross_tile_boundaries_but_not_antimeridian(spark):
    rng = random.Random(1)
    diagonal = [(step, -step) for step in range(-4200, 300)]
    hairpin = [(y, x) for y in (4095, 4097) for x in range(3500, 4700)] + [(4096, 4700)]
    scatter = [
        (y, x) for y in range(240, 272) for x in range(4080, 4112) if rng.random() < 0.4
    ]
    cells = [*diagonal, *hairpin, *scatter, (10, 17999), (10, -18000)]
    trips_df = make_trips_df(
        spark,
        [make_trip(destination=((y + 0.5) / 100, (x + 0.5) / 100)) for y, x in cells]
        * 3,
    )
    assert count_rows(hotspots.hotspot_areas(trips_df)) == count_rows(
        flood_fill(trips_df)
    )


@pytest.mark.parametrize("routes_per_shard", [flow_rank.ROUTES_PER_SHARD, 3])
@pytest.mark.parametrize("iterations", [3, 20])
def test_location_rank_matches_reference_pagerank(trips, iterations, routes_per_shard):
    edges = list(filter(None, map(route, trips.collect())))
    nodes = {node for edge in edges for node in edge}
    out_degrees = Counter(origin for origin, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - out_degrees.keys()) / len(nodes)
        )
        for origin, destination in edges:
            contributions[destination] += scores[origin] / out_degrees[origin]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    ranked_df = flow_rank.location_rank(
        trips, iterations, routes_per_shard=routes_per_shard
    )
    result = {(y, x): score for y, x, score in ranked_df.collect()}
    assert result == pytest.approx(scores, rel=1e-9)
    assert sum(result.values()) == pytest.approx(1)


def test_lateness_percentile_rank_error_is_within_half_a_percent(trips):
    delays = defaultdict(list)
    for row in trips.filter(F.col("datetime").isNotNull()).collect():
        try:
            uploaded_at = datetime.strptime(row.batch_id, "%Y-%m-%d %H-%M-%S")
        except ValueError:
            continue
        delays[lower(row.datasource)].append(
            (uploaded_at - row.datetime).total_seconds()
        )

    result = estimates.lateness_percentiles(trips).collect()
    assert count_rows(row[:2] for row in result) == count_rows(
        (source, len(values)) for source, values in delays.items()
    )
    for source, count, *percentiles in result:
        sorted_delays = sorted(delays[source])
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count + 1), count)
            assert sorted_delays[min_rank - 1] <= value <= sorted_delays[max_rank - 1]


def test_lateness_percentiles_stay_accurate_in_sketch_estimation_mode(spark):
    num_rows = 300_000
    trips_df = spark.range(num_rows).select(
        F.lit("2025-01-01 00-00-00").alias("batch_id"),
        F.lit("kiosk").alias("datasource"),
        F.expr("timestamp_ntz'2025-01-01' - make_dt_interval(0, 0, 0, id)").alias(
            "datetime"
        ),
    )
    expected = [quantile * num_rows for quantile in (0.5, 0.9, 0.99)]
    assert list(estimates.lateness_percentiles(trips_df).first()[2:]) == pytest.approx(
        expected, abs=0.005 * num_rows
    )


def test_distinct_route_estimates_are_within_five_percent(trips):
    routes = defaultdict(list)
    for row in trips.collect():
        if route(row) and row.datetime:
            routes[
                lower(row.region),
                row.datetime.date() - timedelta(row.datetime.weekday()),
            ].append(route(row))

    result = estimates.distinct_routes(trips).collect()
    assert count_rows(row[:3] for row in result) == count_rows(
        (*group_key, len(values)) for group_key, values in routes.items()
    )
    for region, week, _, estimate in result:
        assert estimate == pytest.approx(
            len(set(routes[region, week])), rel=0.05, abs=2
        )


def test_distinct_routes_stay_accurate_in_sketch_estimation_mode(spark):
    rows = [
        make_trip(origin=(1.005 + y / 100, 1), destination=(1, 1.005 + x / 100))
        for y in range(250)
        for x in range(200)
    ]
    assert estimates.distinct_routes(
        make_trips_df(spark, rows)
    ).first().routes == pytest.approx(len(rows), rel=0.05)


@pytest.mark.parametrize("one_in", [100, 5000])
def test_busiest_routes_match_exact_counts(trips, one_in):
    counts = Counter(filter(None, map(route, trips.collect())))
    total = counts.total()
    expected = [
        (*endpoints[0], *endpoints[1], count, total)
        for endpoints, count in counts.items()
        if count * one_in >= total
    ]
    assert count_rows(estimates.busiest_routes(trips, one_in)) == count_rows(expected)


def test_busiest_routes_are_found_among_many_rare_routes(spark):
    num_rows = 500_000
    num_busy_routes = 50
    trips_per_route = 100
    route_id = F.when(
        F.col("id") % 100 == 0, F.col("id") % (100 * num_busy_routes)
    ).otherwise(F.col("id"))
    cell_indices = {
        "origin_lat": F.floor(route_id / 1000),
        "origin_lon": F.lit(0),
        "destination_lat": route_id % 1000,
    }
    trips_df = spark.range(num_rows).withColumns(
        {name: index / 100 + 0.005 for name, index in cell_indices.items()}
    )
    result = estimates.busiest_routes(
        trips_df.withColumn("destination_lon", F.lit(1.0))
    ).collect()
    assert sorted(row.origin_y * 1000 + row.destination_y for row in result) == list(
        range(0, 100 * num_busy_routes, 100)
    )
    assert {(row.trips, row.total_trips) for row in result} == {
        (trips_per_route, num_rows)
    }


def test_route_at_frequency_threshold_is_found_when_pruned_from_most_chunks(spark):
    num_rows, row_id = 500_000, F.col("id")
    is_busy = (row_id < 96) | (row_id % 100_000 == 0)
    cell_indices = {
        "origin_lat": F.floor(row_id / 1000),
        "destination_lat": row_id % 1000,
    }
    trips_df = spark.range(num_rows, numPartitions=5).withColumns(
        {"origin_lon": F.lit(1.0), "destination_lon": F.lit(1.0)}
    )
    trips_df = trips_df.withColumns(
        {
            name: F.when(is_busy, 0).otherwise(y) / 100 + 0.005
            for name, y in cell_indices.items()
        }
    )
    (result,) = estimates.busiest_routes(trips_df).collect()
    assert (result.origin_y, result.destination_y, result.total_trips) == (
        0,
        0,
        num_rows,
    )
    assert 100 - num_rows / 20_000 <= result.trips < 100


def test_stratified_sample_has_exact_size_per_region_and_is_unbiased(trips):
    rows = trips.collect()
    sample = sampling.sample_by_region(trips).collect()
    region_sizes = Counter(lower(row.region) for row in rows)
    sample_sizes = {
        region: math.ceil(size / 100) for region, size in region_sizes.items()
    }
    assert Counter(lower(row.region) for row in sample) == sample_sizes
    assert not Counter(map(repr, sample)) - Counter(map(repr, rows))

    for key_func in (
        lambda row: row.batch_id,
        lambda row: row.datetime and row.datetime.hour,
    ):
        expected, observed = Counter(), Counter(map(key_func, sample))
        for row in rows:
            expected[key_func(row)] += (
                sample_sizes[lower(row.region)] / region_sizes[lower(row.region)]
            )
        assert all(
            abs(observed[key] - mean) <= 5 + 5 * math.sqrt(mean)
            for key, mean in expected.items()
        )


def test_sample_depends_on_seed_and_not_on_partitioning(trips, set_conf):
    def collect_sample(df, **options):
        return Counter(map(repr, sampling.sample_by_region(df, **options).collect()))

    baseline = collect_sample(trips)
    set_conf({"spark.sql.shuffle.partitions": "3"})
    assert collect_sample(trips.repartition(5)) == baseline
    assert collect_sample(trips, seed=1) != baseline


def test_sampling_shuffles_full_rows_only_for_candidates(spark, monkeypatch):
    rows = [make_trip(origin=(1.0, float(i % 45_000))) for i in range(50_000)]
    materialize = sampling.materialized
    shuffle_record_counts = []

    def measure_and_materialize(df):
        if "origin_lon" in df.columns:
            exchanges = (
                node
                for node in iter_plan_nodes(get_executed_plan(df))
                if node.nodeName() == "Exchange"
            )
            shuffle_record_counts.extend(
                node.metrics().apply("shuffleRecordsWritten").value()
                for node in exchanges
            )
        return materialize(df)

    monkeypatch.setattr(sampling, "materialized", measure_and_materialize)
    assert (
        sampling.sample_by_region(materialize(make_trips_df(spark, rows))).count()
        == 500
    )
    assert 500 <= sum(shuffle_record_counts) < 1000


def test_duplicate_rows_are_separate_sampling_candidates(spark):
    sources = ["copied"] * 3 + ["single"]
    rows = [
        make_trip(region=f"r{region}", datasource=source)
        for region in range(4000)
        for source in sources
    ]
    sample_counts = Counter(
        row.datasource
        for row in sampling.sample_by_region(make_trips_df(spark, rows)).collect()
    )
    assert sample_counts["single"] == pytest.approx(1000, abs=110)


def assert_zones_converged(trips_df):
    origins = defaultdict(list)
    zones_by_region = defaultdict(list)
    for row in trips_df.collect():
        if row.region is not None and get_valid_point(row, "origin"):
            origins[row.region.lower()].append(get_valid_point(row, "origin"))
    for row in sorted(zones.origin_zones(trips_df).collect()):
        zones_by_region[row.region].append(row)

    assert zones_by_region.keys() == origins.keys()
    for region, rows in zones_by_region.items():
        points, centroids = np.array(origins[region]), [
            (row.center_lat, row.center_lon) for row in rows
        ]
        assert [row.zone_no for row in rows] == list(
            range(1, min(4, len(set(origins[region]))) + 1)
        )
        assert centroids == sorted(centroids)
        sq_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
        clusters = [
            points[sq_distances.argmin(axis=1) == zone] for zone in range(len(rows))
        ]
        assert [row.trips for row in rows] == [len(cluster) for cluster in clusters]
        assert all(row.trips for row in rows)
        cost = sq_distances.min(axis=1).sum()
        next_cost = sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )
        assert cost - next_cost <= 0.01 * cost + 1e-9


def test_zones_converge(trips):
    assert_zones_converged(trips)


def test_zones_split_tight_cluster_despite_distant_outlier(spark):
    tight_cluster = [(10 + step * 1e-6, 20.1) for step in range(5)] * 7
    rows = [make_trip(origin=origin) for origin in [*tight_cluster, (-80.0, -170.0)]]
    rows += [make_trip(region="one place", origin=(0.1, 0.7))] * 3
    rows += [
        make_trip(region="square", origin=(lat, lon))
        for lat in (1.0, 2.0, 3.0)
        for lon in (1.0, 2.0, 3.0)
    ]
    assert_zones_converged(make_trips_df(spark, rows))


def test_zones_find_well_separated_clusters(spark):
    rng = random.Random(2)
    centroids = [(1.0, 1.0), (2.0, 5.0), (5.0, 2.0), (6.0, 6.0)]
    rows = [
        make_trip(origin=(rng.gauss(lat, 0.1), rng.gauss(lon, 0.1)))
        for lat, lon in centroids
        for _ in range(100)
    ]
    result = sorted(zones.origin_zones(make_trips_df(spark, rows)).collect())
    assert [
        (round(row.center_lat), round(row.center_lon), row.trips) for row in result
    ] == [(*c, 100) for c in centroids]


@pytest.mark.parametrize("data", ["small", "medium", "large", "odd"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_dirs, data):
    fact_df = table(spark, data_dirs[data], "facttrips")
    daily_trips = Counter()
    for row in fact_df.dropna(subset=["cdregion", "datetime"]).collect():
        daily_trips[row.cdregion, row.datetime.date()] += row.count_trips
    holdout_days = [
        max(day for _, day in daily_trips) - timedelta(offset) for offset in range(7)
    ]
    regions = {region for region, day in daily_trips if day < min(holdout_days)}

    result = forecast.forecast_daily_trips(fact_df).collect()
    assert count_rows(row[:3] for row in result) == count_rows(
        (key, day, daily_trips[key, day]) for key in regions for day in holdout_days
    )
    assert all(0 <= row.predicted_trips < math.inf for row in result)
    model_error = sum((actual - predicted) ** 2 for _, _, actual, predicted in result)
    baseline_error = sum(
        (actual - daily_trips[region, day - timedelta(7)]) ** 2
        for region, day, actual, _ in result
    )
    assert (
        model_error <= 1.1 * baseline_error
        if data == "odd"
        else model_error < baseline_error
    )


def test_forecast_trains_on_unclipped_count_of_oldest_day(spark):
    rng = random.Random(1)
    days = [datetime(2022, 1, 3) + timedelta(day) for day in range(1050)]
    rows = [
        (f"r{region}", "s", day, rng.randint(380, 420))
        for region in range(6)
        for day in days
    ]

    def predict_total(oldest_count):
        fact_df = create_small_df(
            spark, [*rows, ("r0", "t", days[0], oldest_count)], FACT_SCHEMA
        )
        return sum(
            row[3]
            for row in forecast.forecast_daily_trips(fact_df).collect()
            if row.cdregion == "r0"
        )

    assert predict_total(10_000) + 1 < predict_total(30_000)


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_forecast_ignores_holdout_counts(spark, data_dirs, data):
    fact_df = table(spark, data_dirs[data], "facttrips")
    baseline = forecast.forecast_daily_trips(fact_df).drop("actual_trips").collect()
    is_holdout = F.col("datetime").cast("date") >= min(
        row.trip_date for row in baseline
    )
    modified_df = fact_df.withColumn(
        "count_trips", F.col("count_trips") + F.when(is_holdout, 1000).otherwise(0)
    )
    assert_close_rows(
        forecast.forecast_daily_trips(modified_df).drop("actual_trips"), baseline
    )


def test_forecast_adapts_to_trending_regions(spark):
    days = [datetime(2024, 1, 1) + timedelta(day) for day in range(140)]
    rows = [
        ("rising", "s", day, 10 * i) for i, day in enumerate(days) if day.weekday() < 3
    ]
    rows += [
        ("falling", "s", day, 1400 - 10 * i)
        for i, day in enumerate(days)
        if day.weekday() > 3
    ]
    predictions = {
        row[:2]: row[3]
        for row in forecast.forecast_daily_trips(
            create_small_df(spark, rows, FACT_SCHEMA)
        ).collect()
    }
    assert predictions["rising", date(2024, 5, 13)] == pytest.approx(1260)
    assert predictions["falling", date(2024, 5, 13)] == 0


def test_forecast_is_robust_to_historical_outlier(spark):
    days = [datetime(2024, 1, 1) + timedelta(day) for day in range(140)]
    rows = [(region, "s", day, 400) for region in ("steady", "spoiled") for day in days]
    rows.append(("spoiled", "s", days[-20], 5_000_000))
    result = forecast.forecast_daily_trips(
        create_small_df(spark, rows, FACT_SCHEMA)
    ).collect()
    assert [row.predicted_trips for row in result] == pytest.approx(
        [400] * 14, rel=0.11
    )


def test_region_inference_is_no_worse_than_majority_vote_per_degree_cell(trips):
    rows = [row for row in trips.collect() if get_valid_point(row, "origin")]
    latest_batch_id = trips.agg(F.max("batch_id")).first()[0]
    votes = defaultdict(Counter)
    for row in rows:
        if row.batch_id != latest_batch_id and row.region is not None:
            votes[math.floor(row.origin_lat), math.floor(row.origin_lon)][
                row.region.lower()
            ] += 1
    majority_regions = {
        cell: min(counts, key=lambda name: (-counts[name], name))
        for cell, counts in votes.items()
    }

    result = region_model.infer_missing_region(trips).collect()
    inference_rows = [
        row for row in rows if row.batch_id == latest_batch_id or row.region is None
    ]
    assert count_rows(row[:4] for row in result) == count_rows(
        (r.batch_id, *get_valid_point(r, "origin"), lower(r.region))
        for r in inference_rows
    )
    assert {row.predicted_region for row in result} <= {
        name for counts in votes.values() for name in counts
    }
    assert len({(*row[1:3], row.predicted_region) for row in result}) == len(
        {row[1:3] for row in result}
    )
    labeled_rows = [row for row in result if row.region is not None]
    baseline_correct = sum(
        majority_regions.get((math.floor(r.origin_lat), math.floor(r.origin_lon)))
        == r.region
        for r in labeled_rows
    )
    assert (
        sum(row.predicted_region == row.region for row in labeled_rows)
        >= baseline_correct
    )


@pytest.mark.parametrize(("n_strays", "expected"), [(2, "alder"), (40, "birch")])
def test_finer_cell_overrides_degree_cell_only_with_sufficient_support(
    spark, n_strays, expected
):
    rows = [
        make_trip("b1", "Alder", origin=(10.9, 20.9 + step / 1e4))
        for step in range(100)
    ]
    rows += [
        make_trip("b1", "Birch", origin=(10.01, 20.01 + step / 1e4))
        for step in range(n_strays)
    ]
    result_df = region_model.infer_missing_region(
        make_trips_df(spark, [*rows, make_trip("b2", None, origin=(10.01, 20.01))])
    )
    assert [row.predicted_region for row in result_df.collect()] == [expected]


def test_holdout_regions_are_excluded_from_training(spark):
    rows = [
        make_trip("b1", "Far", origin=(-89.0, -179.0)),
        *[make_trip("b2", "Near", origin=(89.0, 179.0))] * 20,
    ]
    trained_df = region_model.infer_missing_region(make_trips_df(spark, rows))
    assert [row.predicted_region for row in trained_df.collect()] == ["far"] * 20
    untrained_df = region_model.infer_missing_region(make_trips_df(spark, rows[1:]))
    assert [row.predicted_region for row in untrained_df.collect()] == [None] * 20
