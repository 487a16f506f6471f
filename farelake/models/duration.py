"""Trip duration prediction from distance, pickup hour, and pickup and dropoff locations.

Traffic and location have multiplicative effects on duration, so the model is linear in log minutes.
The back-transformed prediction estimates the median, which minimises absolute error.
"""

import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import (
    MAX_MINUTES,
    is_plausible_trip,
    is_valid,
    trip_minutes,
)
from farelake.models.traits import aggregate_training_data, with_features
from farelake.operators.bronze import deduplicate_trips_with_id, valid_trips
from farelake.schemas import PICKUP

# Regularisation roughly halves the coefficient of a feature seen in this many trips.
_PRIOR_TRIPS = 5.0


def _feature_columns() -> dict[str, Column]:
    return {
        "origin": F.col("pulocationid"),
        "destination": F.col("dolocationid"),
        "hour": F.hour(PICKUP),
        "log_miles": F.rint(F.log1p("trip_distance") * 25) / 25,
    }


def _build_features(df: DataFrame) -> DataFrame:
    return with_features(df, ["origin", "destination", "hour"], ["log_miles"])


def train(trips: DataFrame, model_path: str) -> None:
    """Fit the model on valid, plausible trips and save it to `model_path`, which must not exist."""
    plausible_trips = valid_trips(trips.filter(is_plausible_trip()))
    label = F.avg(F.log(trip_minutes())).alias("label")
    training_data, trip_count = aggregate_training_data(
        plausible_trips, _feature_columns(), label
    )
    ridge = LinearRegression(
        weightCol="weight",
        regParam=_PRIOR_TRIPS / trip_count,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    ridge.fit(_build_features(training_data)).save(model_path)


def score(trips: DataFrame, model_path: str) -> DataFrame:
    """Return the actual and predicted minutes for each valid, plausible trip."""
    plausible_trips = deduplicate_trips_with_id(
        trips.filter(is_valid() & is_plausible_trip())
    )
    model = LinearRegressionModel.load(model_path)
    scored = model.transform(
        _build_features(plausible_trips.withColumns(_feature_columns()))
    )
    return scored.select(
        "raw_trip_id",
        trip_minutes().alias("actual_minutes"),
        F.exp(F.least("prediction", F.lit(math.log(MAX_MINUTES)))).alias(
            "predicted_minutes"
        ),
    )
