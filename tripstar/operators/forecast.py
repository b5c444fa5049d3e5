"""Forecast one week of daily trips per region.

The model is an ensemble of four simple forecasts, each of which allocates last week's total trips across regions and
weekdays. Some use last week's distribution to track change, and others use a recency-weighted history to smooth noise.
The ensemble weights are chosen by backtesting on the preceding weeks.

Input counts are never modified or dropped. Robustness to bad loads comes from the estimator, which is clipped to within
counting noise of the same weekday last week (limited translation; Efron and Morris, 1972).
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.times import day_of
from tripstar.operators.trends import daily_trips
from tripstar.runtime import materialized

FORECASTS = ("last_week", "usual_day", "last_level", "usual_level")

# Weights follow an inverse-square decay with age, falling to a quarter this many weeks before last week.
_QUARTER_WEIGHT_WEEKS = 6
_MAX_SHIFT_IN_DEVIATIONS = 2
_WEIGHT_STEPS = 10


def forecast_daily_trips(fact: DataFrame, backtest_weeks: int = 8) -> DataFrame:
    """Hold out the fact table's last seven days and forecast them for each region key with prior history.

    Ensemble weights are fitted on the preceding ``backtest_weeks`` using an expanding-window backtest.
    """
    non_null_df = fact.filter(F.col("cdregion").isNotNull())
    last_day = F.lit(non_null_df.agg(day_of(F.max("datetime"))).first()[0]).cast("date")
    forecasts = _with_forecasts(
        materialized(
            _build_target_days(daily_trips(non_null_df), last_day, backtest_weeks)
        )
    )
    weights = _fit_ensemble_weights(forecasts.filter(F.col("weeks_ago") > 0))

    ensemble = sum(F.col(name) * weight for name, weight in zip(FORECASTS, weights))
    baseline = F.col("last_week")
    max_shift = _MAX_SHIFT_IN_DEVIATIONS * F.sqrt(F.abs(baseline) + 1)
    return forecasts.filter(F.col("weeks_ago") == 0).select(
        "cdregion",
        F.date_sub(last_day, "weekday").alias("trip_date"),
        F.col("trips").alias("actual_trips"),
        F.greatest(
            F.least(ensemble, baseline + max_shift), baseline - max_shift, F.lit(0.0)
        ).alias("predicted_trips"),
    )


def _build_target_days(
    daily_counts: DataFrame, last_day: Column, backtest_weeks: int
) -> DataFrame:
    """Build one row per region, ``weeks_ago`` and ``weekday``, for regions with history before the target week.

    Each row has the actual ``trips``, the count from ``last_week``, and ``usual``, the recency-weighted sum for that
    weekday over all earlier weeks.
    """
    days_ago = F.datediff(last_day, "trip_date")
    age_weeks = F.floor(days_ago / 7) - F.col("weeks_ago")
    trips = F.col("trips")
    weight = F.pow(1 + (age_weeks - 1) / _QUARTER_WEIGHT_WEEKS, -2)

    def aggregate_weekday(weekday: int) -> Column:
        def sum_if(age_condition: Column, value: Column) -> Column:
            return F.sum(
                F.when((days_ago % 7 == weekday) & age_condition, value).otherwise(0)
            )

        return F.struct(
            F.lit(weekday).alias("weekday"),
            sum_if(age_weeks == 0, trips).alias("trips"),
            sum_if(age_weeks == 1, trips).cast("double").alias("last_week"),
            sum_if(age_weeks >= 1, trips * weight).alias("usual"),
        )

    return (
        daily_counts.withColumn(
            "weeks_ago", F.explode(F.sequence(F.lit(0), F.lit(backtest_weeks)))
        )
        .groupBy("cdregion", "weeks_ago")
        .agg(
            F.array(*map(aggregate_weekday, range(7))).alias("days"),
            F.max(age_weeks).alias("age"),
        )
        .filter(F.col("age") >= 1)
        .select("cdregion", "weeks_ago", F.inline("days"))
    )


def _with_forecasts(target_days: DataFrame) -> DataFrame:
    """Add the ``FORECASTS`` columns for each target day, using only data from earlier weeks."""
    week_window = Window.partitionBy("weeks_ago")
    region_week_window = Window.partitionBy("cdregion", "weeks_ago")
    global_factors = (
        target_days.groupBy("weeks_ago", "weekday")
        .agg(F.sum("last_week").alias("last_week"), F.sum("usual").alias("usual"))
        .select(
            "weeks_ago",
            "weekday",
            F.try_divide(
                F.sum("last_week").over(week_window), F.sum("usual").over(week_window)
            ).alias("to_last_week"),
            F.try_divide("usual", F.sum("usual").over(week_window)).alias(
                "weekday_share"
            ),
        )
    )
    forecasts = {
        "usual_day": F.col("usual") * F.col("to_last_week"),
        "last_level": F.sum("last_week").over(region_week_window)
        * F.col("weekday_share"),
        "usual_level": F.sum("usual").over(region_week_window)
        * F.col("to_last_week")
        * F.col("weekday_share"),
    }
    return (
        target_days.join(global_factors, ["weeks_ago", "weekday"])
        .withColumns(forecasts)
        .fillna(0.0, FORECASTS)
    )


def _fit_ensemble_weights(backtest_df: DataFrame) -> list[float]:
    """Grid search weights (steps of 0.1, summing to 1) to minimize squared error. Ties favor earlier ``FORECASTS``."""
    errors = [F.col(name) - F.col("trips") for name in FORECASTS]
    product_sums = backtest_df.agg(
        *(F.coalesce(F.sum(x * y), F.lit(0.0)) for x in errors for y in errors)
    ).first()
    gram_matrix = np.reshape(product_sums, (len(errors), len(errors)))
    candidate_weights = (
        np.bincount(indices, minlength=len(errors)) / _WEIGHT_STEPS
        for indices in combinations_with_replacement(range(len(errors)), _WEIGHT_STEPS)
    )
    return min(
        candidate_weights,
        key=lambda weights: np.float32(weights @ gram_matrix @ weights),
    ).tolist()
