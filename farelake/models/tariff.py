"""Least-squares estimation of each month's standard tariff from observed fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import is_plausible_trip, pickup_month, trip_minutes
from farelake.operators.bronze import valid_trips

STANDARD_RATE = 1
MAX_FARE = 500

# Treat miles and minutes as collinear when 1 - r**2 is within floating-point error of zero.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit fare = `base_fare` + `per_mile` * miles + `per_minute` * minutes per month, with `rmse`.

    A single aggregation computes the covariances for all months, and the normal equations are
    solved in closed form. Months with too few trips or no unique solution are omitted.
    """
    fare = F.col("fare_amount")
    is_standard_fare = (
        (F.col("ratecodeid") == STANDARD_RATE) & (fare > 0) & (fare <= MAX_FARE)
    )
    observations = valid_trips(
        trips.filter(is_standard_fare & is_plausible_trip())
    ).select(
        pickup_month().alias("month"),
        F.col("trip_distance").alias("x"),
        trip_minutes().alias("t"),
        fare.alias("y"),
    )
    mean_x, mean_t, mean_y = (F.avg(name) for name in "xty")
    var_x, var_t, var_y = (F.var_pop(name) for name in "xty")
    cov_xt, cov_xy, cov_ty = (F.covar_pop(*pair) for pair in ("xt", "xy", "ty"))

    determinant = var_x * var_t - cov_xt * cov_xt
    per_mile = F.try_divide(cov_xy * var_t - cov_ty * cov_xt, determinant)
    per_minute = F.try_divide(cov_ty * var_x - cov_xy * cov_xt, determinant)
    residual_variance = F.greatest(
        var_y - per_mile * cov_xy - per_minute * cov_ty, F.lit(0.0)
    )
    fits = observations.groupBy("month").agg(
        F.count("*").alias("trip_count"),
        (mean_y - per_mile * mean_x - per_minute * mean_t).alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.sqrt(residual_variance).alias("rmse"),
        (determinant > _COLLINEARITY_TOLERANCE * var_x * var_t).alias("unique"),
    )
    return fits.filter(F.col("unique") & (F.col("trip_count") >= min_trips)).drop(
        "unique"
    )
