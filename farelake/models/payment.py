"""Prediction of the probability that a trip is paid in cash rather than by card.

Amounts are excluded from the features: tips are only recorded for cards and would leak the label.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import MAX_MILES, is_valid
from farelake.models.traits import aggregate_training_data, with_features
from farelake.operators.bronze import deduplicate_trips_with_id, valid_trips
from farelake.schemas import PICKUP

CARD, CASH = 1, 2

# Precision (inverse variance) of the prior on each log-odds coefficient.
_PRIOR_PRECISION = 4.0
_MIN_PROBABILITY = 1e-4
_LARGE_GROUP = 6


def _feature_columns() -> dict[str, Column]:
    miles = F.col("trip_distance")
    passengers = F.col("passenger_count")
    return {
        "origin": F.col("pulocationid"),
        "destination": F.col("dolocationid"),
        "hour": F.hour(PICKUP),
        "distance_band": F.when(miles <= MAX_MILES, F.floor(2 * F.log1p(miles))),
        "riders": F.when(passengers > _LARGE_GROUP, _LARGE_GROUP).when(
            passengers >= 0, passengers
        ),
    }


def _filter_card_or_cash(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("payment_type").isin(CARD, CASH))


def train(trips: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on valid card and cash trips and save it to a new `model_path`."""
    features = _feature_columns()
    label = (F.col("payment_type") == CASH).cast("double")
    training_data, trip_count = aggregate_training_data(
        valid_trips(_filter_card_or_cash(trips)), features | {"label": label}
    )
    classifier = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=_PRIOR_PRECISION / trip_count,
        standardization=False,
        tol=1e-4,
    )
    classifier.fit(with_features(training_data, list(features), [])).save(model_path)


def score(trips: DataFrame, model_path: str) -> DataFrame:
    """Return the actual label and predicted cash probability for each valid card or cash trip."""
    features = _feature_columns()
    scoring_data = deduplicate_trips_with_id(
        _filter_card_or_cash(trips).filter(is_valid())
    ).withColumns(features)
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(with_features(scoring_data, list(features), []))
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return scored.select(
        "raw_trip_id",
        (F.col("payment_type") == CASH).alias("paid_cash"),
        clipped.alias("cash_probability"),
    )
