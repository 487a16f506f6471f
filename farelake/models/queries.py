"""Entry points for running the models on a lake or a table export.

Trained models are saved to `model_path` and loaded from there for scoring. The path must not exist
and defaults to a location in the scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.models import anomalies, duration, forecast, payment, rhythms, tariff
from farelake.schemas import PICKUP, TIME
from farelake.scratch import resolve_output_path
from farelake.sources.inputs import Data, open_source

SCORING_START_DATE = date(2025, 11, 1)
FORECAST_START_DATE = date(2025, 12, 4)


def _split_by_date(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col(PICKUP) < F.lit(cutoff).cast(TIME)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def fare_tariff_fit(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate each month's base fare, per-mile and per-minute rates to detect tariff drift."""
    return tariff.fit_tariffs(open_source(spark, data).trips())


def trip_duration_model(
    spark: SparkSession,
    data: Data,
    score_from: date = SCORING_START_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Train on trips before `score_from` and predict duration in minutes for the rest."""
    training_trips, scoring_trips = _split_by_date(
        open_source(spark, data).trips(), score_from
    )
    model_uri = resolve_output_path(spark, model_path, "model").uri
    duration.train(training_trips, model_uri)
    return duration.score(scoring_trips, model_uri)


def cash_payment_model(
    spark: SparkSession,
    data: Data,
    score_from: date = SCORING_START_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Train on trips before `score_from` and predict cash payment probability for the rest."""
    training_trips, scoring_trips = _split_by_date(
        open_source(spark, data).trips(), score_from
    )
    model_uri = resolve_output_path(spark, model_path, "model").uri
    payment.train(training_trips, model_uri)
    return payment.score(scoring_trips, model_uri)


def zone_demand_forecast(
    spark: SparkSession, data: Data, start: date = FORECAST_START_DATE
) -> DataFrame:
    """Return four weeks of forecast and actual daily pickups per location."""
    return forecast.forecast_demand(open_source(spark, data).trips(), start)


def zone_profile_clusters(spark: SparkSession, data: Data) -> DataFrame:
    """Group pickup locations into four clusters by hourly demand profile."""
    return rhythms.cluster_profiles(
        rhythms.build_hourly_profiles(open_source(spark, data).trips())
    )


def trip_anomaly_scores(
    spark: SparkSession, data: Data, model_path: str | None = None
) -> DataFrame:
    """Score every valid trip for anomalies in distance, duration, route and charges."""
    trips = open_source(spark, data).trips()
    model_uri = resolve_output_path(spark, model_path, "model").uri
    anomalies.train(trips, model_uri)
    return anomalies.score_with(trips, model_uri)
