"""Anomaly scoring of valid trips against baselines of comparable trips.

A *signal* compares one measure with its baseline in a context, e.g. duration among trips of similar
distance and time of day. Baselines use the median and an IQR-based spread, so they are robust to
outliers in the training data. A trip's score is its largest absolute z-score, and the corresponding
signal explains the anomaly. Contexts with few trips are shrunk towards the signal's global
baseline, so even sparse contexts get a baseline.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.money import sum_columns
from farelake.functions.trips import is_valid, trip_minutes
from farelake.operators.bronze import (
    deduplicate_trips_with_id,
    repartition_by_file_and_time,
    valid_trips,
)
from farelake.operators.ordering import exact_percentiles
from farelake.schemas import (
    CHARGE_COLUMNS,
    DOUBLE,
    LONG,
    PICKUP,
    ROUTE_KEY,
    TEXT,
    schema,
)
from farelake.scratch import materialize
from farelake.sources.paths import LakePath

BASELINE_SCHEMA = schema(signal=TEXT, context=LONG, centre=DOUBLE, spread=DOUBLE)

# Measures are log-scaled, so these are relative: a 2% bin width and a 10% minimum spread.
_STEP = 0.02
_MIN_SPREAD = 0.1

_QUARTILES = {"q1": 25, "q2": 50, "q3": 75}
_IQR_IN_SIGMAS = 1.349
_LOG_LIMIT = 50.0

# Prior weight, in trips, for shrinking a context's spread towards the signal's global spread.
_PRIOR_TRIPS = 20


class _Signal(NamedTuple):
    measure: Column
    context: Column | None = None


def _signed_log(value: Column) -> Column:
    """Apply a sign-preserving log transform (asinh), clipped to stay finite even for NaN."""
    magnitude = F.least(F.asinh(F.abs(value)), F.lit(_LOG_LIMIT))
    return F.nanvl(F.signum(value), F.lit(1.0)) * magnitude


def _with_log_features(trips: DataFrame) -> DataFrame:
    """Add the log features shared by the signals, so that each is computed only once."""
    features = {
        "log_miles": F.col("trip_distance"),
        "log_minutes": trip_minutes(),
        "log_fare": F.col("fare_amount"),
        "log_charges": sum_columns(
            [F.coalesce(name, F.lit(0.0)) for name in CHARGE_COLUMNS]
        ),
        "log_total": F.col("total_amount"),
    }
    return trips.withColumns(features).withColumns(
        {name: _signed_log(F.col(name)) for name in features}
    )


def _signals() -> dict[str, _Signal]:
    """Return the signals by name. A signal without a context uses one baseline for all trips."""

    def context_key(*columns: Column | str) -> Column:
        return F.xxhash64(*[F.coalesce(column, F.lit(-(2**40))) for column in columns])

    miles = F.col("log_miles")
    fare = F.col("log_fare")
    charges = F.col("log_charges")
    distance_bin = F.floor(miles * 5)
    hour_bin = F.floor(F.hour(PICKUP) / 3)
    return {
        "distance": _Signal(miles),
        "distance_for_route": _Signal(miles, context_key(*ROUTE_KEY)),
        "duration_for_distance": _Signal(
            F.col("log_minutes"), context_key(distance_bin, hour_bin)
        ),
        "fare_for_distance": _Signal(fare, context_key(distance_bin, "ratecodeid")),
        "extras_for_fare": _Signal(
            charges - fare, context_key(F.floor(fare * 2), "payment_type")
        ),
        "total_for_charges": _Signal(F.col("log_total") - charges),
    }


def fit_baselines(trips: DataFrame) -> DataFrame:
    """Fit a baseline for each signal and context with at least one valid trip."""
    signal_structs = [
        F.struct(
            F.lit(name).alias("signal"),
            F.lit(context).cast(LONG).alias("context"),
            F.rint(measure / _STEP).cast(LONG).alias("steps"),
        )
        for name, (measure, context) in _signals().items()
    ]
    steps = F.col("steps")
    valid = valid_trips(deduplicate_trips_with_id(repartition_by_file_and_time(trips)))
    measurements = _with_log_features(valid).select(F.inline(F.array(signal_structs)))
    quartiles = exact_percentiles(
        measurements.filter(steps.isNotNull()), ["signal", "context"], steps, _QUARTILES
    )
    spread = (F.col("q3") - F.col("q1")) * _STEP / _IQR_IN_SIGMAS
    raw_baselines = quartiles.select(
        "signal",
        "context",
        "size",
        (F.col("q2") * _STEP).alias("centre"),
        F.greatest(spread, F.lit(_MIN_SPREAD)).alias("spread"),
    )
    return _apply_shrinkage(materialize(raw_baselines))


def _apply_shrinkage(raw_baselines: DataFrame) -> DataFrame:
    """Shrink each context's baseline towards the signal's global one, more so for small samples."""
    size = F.col("size")
    centre = F.col("centre")
    log_spread = F.log("spread")

    def weighted_mean(value: Column) -> Column:
        return F.sum(size * value) / F.sum(size)

    priors = raw_baselines.groupBy("signal").agg(
        weighted_mean(centre).alias("usual_centre"),
        weighted_mean(log_spread).alias("usual_log_spread"),
        F.abs(weighted_mean(centre**2) - weighted_mean(centre) ** 2).alias(
            "variance_of_centres"
        ),
    )
    prior_centre = F.col("usual_centre")
    prior_log_spread = F.col("usual_log_spread")
    scaled_variance = size * F.col("variance_of_centres")
    context_weight = scaled_variance / (scaled_variance + F.exp(2 * prior_log_spread))
    pooled = ((size - 1) * log_spread + _PRIOR_TRIPS * prior_log_spread) / (
        size - 1 + _PRIOR_TRIPS
    )
    return raw_baselines.join(priors, "signal").select(
        "signal",
        "context",
        (prior_centre + context_weight * (centre - prior_centre)).alias("centre"),
        (F.exp(pooled) * F.sqrt(1 + context_weight / size)).alias("spread"),
    )


def _with_deviation(
    trips: DataFrame, baselines: DataFrame, name: str, signal: _Signal
) -> DataFrame:
    """Add column `name` with the trip's absolute z-score, or null if it has no baseline."""
    signal_baselines = baselines.filter(F.col("signal") == name)
    baseline = F.struct("centre", "spread")
    if signal.context is None:
        with_baseline = trips.withColumn(
            "norm", signal_baselines.select(baseline).scalar()
        )
    else:
        keyed = trips.withColumn("context", signal.context)
        with_baseline = keyed.join(
            signal_baselines.select("context", baseline.alias("norm")),
            "context",
            "left",
        )
    deviation = F.abs(signal.measure - F.col("norm.centre")) / F.col("norm.spread")
    return with_baseline.select(*trips.columns, deviation.alias(name))


def score(trips: DataFrame, baselines: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each valid trip with its `anomaly_score`, `main_signal` and `is_suspicious` flag."""
    signals = _signals()

    # Run the joins before deduplication and everything else after it. In a single stage, the
    # generated code would be too large for the JVM to compile.
    scored = _with_log_features(repartition_by_file_and_time(trips.filter(is_valid())))
    for name, signal in signals.items():
        if signal.context is not None:
            scored = _with_deviation(scored, baselines, name, signal)
    scored = _with_log_features(deduplicate_trips_with_id(scored))
    for name, signal in signals.items():
        if signal.context is None:
            scored = _with_deviation(scored, baselines, name, signal)

    anomaly_score = F.col("anomaly_score")
    main_signal = F.get(
        F.lit(list(signals)), F.array_position(F.array(*signals), anomaly_score) - 1
    )
    return scored.withColumn("anomaly_score", F.greatest(F.lit(0.0), *signals)).select(
        "raw_trip_id",
        *ROUTE_KEY,
        "trip_distance",
        trip_minutes().alias("minutes"),
        "total_amount",
        anomaly_score,
        F.when(anomaly_score > 0, main_signal).alias("main_signal"),
        (anomaly_score >= threshold).alias("is_suspicious"),
    )


def train(trips: DataFrame, model_path: str) -> None:
    """Fit the baselines and save them to `model_path`, which must not exist."""
    fit_baselines(trips).write.parquet(model_path)


def score_with(trips: DataFrame, model_path: str) -> DataFrame:
    """Run `score` with the baselines saved at `model_path`."""
    spark = trips.sparkSession
    return score(
        trips,
        spark.read.schema(BASELINE_SCHEMA).parquet(
            LakePath(spark, model_path).literal_glob
        ),
    )
