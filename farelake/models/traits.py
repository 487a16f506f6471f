"""Feature helpers for the duration and payment models, which use a few low-cardinality features.

Trips with identical features are aggregated into one weighted row before fitting. The optimiser
then iterates over a table bounded by feature cardinality, and the trips are scanned only once.
"""

from collections.abc import Mapping

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.scratch import checkpoint

_NUM_HASH_FEATURES = 1 << 14


class EmptyTrainingSetError(ValueError):
    """Raised when there are no trips to train on."""


def with_features(
    df: DataFrame, categorical_columns: list[str], numeric_columns: list[str]
) -> DataFrame:
    """Add a `features` vector. Feature hashing needs no vocabulary and ignores null values."""
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=categorical_columns + numeric_columns,
        categoricalCols=categorical_columns,
        outputCol="features",
    )
    return hasher.transform(df)


def aggregate_training_data(
    trips: DataFrame, features: Mapping[str, Column], *aggregations: Column
) -> tuple[DataFrame, int]:
    """Return the `weight` and aggregations per feature combination, and the total trip count."""
    keys = [column.alias(name) for name, column in features.items()]
    training_data = checkpoint(
        trips.groupBy(keys).agg(F.count("*").alias("weight"), *aggregations)
    )
    trip_count = training_data.agg(F.sum("weight")).first()[0]
    if not trip_count:
        raise EmptyTrainingSetError("no usable trip lies in the training period")
    return training_data, trip_count
