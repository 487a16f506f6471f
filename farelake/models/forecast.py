"""Top-down forecast of daily pickups per location.

A forecast is the product of the citywide weekly total, the location's share of that total, and the
weekday's share of the location's trips. Daily counts per location are too noisy to show
seasonality, so only the citywide total is extrapolated and the shares are averaged over all weeks.
All history is used, with time-decayed weights, and the same formula applies to any history length.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.bronze import valid_trips
from farelake.schemas import PICKUP
from farelake.scratch import checkpoint

_DAYS_PER_WEEK = 7
_DECAY_WEEKS = 52
_LOOKBACK_WEEKS = (2, 8)

# Strength of the regularisation towards a persistence forecast (the current level continues).
_RIDGE_PENALTY = 0.5

# Prior weight, in trips, for shrinking a location's weekday shares towards the citywide shares.
_PRIOR_TRIPS = 50


def forecast_demand(trips: DataFrame, start: date, horizon_days: int = 28) -> DataFrame:
    """Return forecast and actual daily pickups from `start` for each location with history."""
    day_offset = F.datediff(F.col(PICKUP).cast("date"), F.lit(start)).alias("day")
    pickups = valid_trips(trips.filter(F.col("pulocationid").isNotNull()))
    daily_counts = checkpoint(pickups.groupBy("pulocationid", day_offset).count())

    history = daily_counts.filter(F.col("day") < 0).withColumns(
        {
            "age": F.floor((-1 - F.col("day")) / _DAYS_PER_WEEK),
            "weekday": F.pmod("day", F.lit(_DAYS_PER_WEEK)),
        }
    )
    city_counts = _city_by_week_and_weekday(history)
    week_weights = _week_weights(city_counts.sum(axis=1))
    weekly_forecast = _extrapolate(
        city_counts.sum(axis=1), week_weights, math.ceil(horizon_days / _DAYS_PER_WEEK)
    )
    city_day_shares = (week_weights @ city_counts + 1) / (
        week_weights @ city_counts + 1
    ).sum()

    weight = F.col("count") * _decay_weight(F.col("age"))
    by_weekday = [
        F.sum(F.when(F.col("weekday") == d, weight).otherwise(0))
        for d in range(_DAYS_PER_WEEK)
    ]
    location_weights = history.groupBy("pulocationid").agg(
        F.sum(weight).alias("weight"), F.array(by_weekday).alias("by_weekday")
    )

    weekday = F.col("day") % _DAYS_PER_WEEK
    city_trips = F.lit(weekly_forecast.tolist())[F.floor(F.col("day") / _DAYS_PER_WEEK)]
    location_share = F.try_divide("weight", history.agg(F.sum(weight)).scalar())
    prior = _PRIOR_TRIPS * F.lit(city_day_shares.tolist())[weekday]
    day_share = (F.col("by_weekday")[weekday] + prior) / (
        F.col("weight") + _PRIOR_TRIPS
    )
    return (
        location_weights.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
        )
        .join(daily_counts, ["pulocationid", "day"], "left")
        .select(
            "pulocationid",
            F.date_add(F.lit(start), "day").alias("forecast_date"),
            F.coalesce("count", F.lit(0)).alias("actual_trips"),
            F.coalesce(city_trips * location_share * day_share, F.lit(0.0)).alias(
                "forecast_trips"
            ),
        )
    )


def _decay_weight(age: Column | np.ndarray) -> Column | np.ndarray:
    """Return the decay weight for data that is `age` weeks old. It never reaches zero."""
    return (1 + age / _DECAY_WEEKS) ** -2


def _city_by_week_and_weekday(history: DataFrame) -> np.ndarray:
    """Collect citywide trip counts into a week-by-weekday matrix, oldest week first."""
    rows = history.groupBy("age", "weekday").sum("count").collect()
    city_counts = np.zeros(
        (max((row.age for row in rows), default=0) + 1, _DAYS_PER_WEEK)
    )
    for age, weekday, count in rows:
        city_counts[-1 - age, weekday] = count
    return city_counts


def _week_weights(totals: np.ndarray) -> np.ndarray:
    """Weight each week by its age and by the cumulative share of trips up to that week.

    This gives negligible weight to the gap between an early outlier and the real start of the data.
    """
    cumulative = np.cumsum(totals + 1e-9)
    return (cumulative / cumulative[-1]) ** 2 * _decay_weight(
        np.arange(len(totals))[::-1]
    )


def _extrapolate(
    totals: np.ndarray, weights: np.ndarray, horizon_weeks: int
) -> np.ndarray:
    """Forecast weekly totals by ridge regression on demeaned 2-week and 8-week moving averages.

    Together, the two windows capture the phase of the demand cycle. With little history, the ridge
    penalty dominates and the forecast tends towards the average of the last two weeks.
    """
    mean = np.average(totals, weights=weights)
    demeaned = totals - mean
    padded = (np.pad(demeaned, (window - 1, 0), "edge") for window in _LOOKBACK_WEEKS)
    moving_averages = np.column_stack(
        [
            np.convolve(series, np.ones(window) / window, "valid")
            for series, window in zip(padded, _LOOKBACK_WEEKS)
        ]
    )
    ridge = (_RIDGE_PENALTY * weights @ demeaned**2 + 1) * np.eye(len(_LOOKBACK_WEEKS))

    def predict(step: int) -> float:
        features = moving_averages[:-step]
        weighted_features = moving_averages[:-step].T * weights[:-step]
        change = demeaned[step:] - features[:, 0]
        coefficients = np.linalg.solve(
            weighted_features @ features + ridge, weighted_features @ change
        )
        return mean + moving_averages[-1, 0] + moving_averages[-1] @ coefficients

    return np.maximum([predict(step) for step in range(1, horizon_weeks + 1)], 0)
