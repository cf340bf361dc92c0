"""Linear regression of metered fares per service, fitted by least squares in a single pass over the facts."""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    spark_partition_id,
    sqrt,
    when,
)

from cabstand.functions.times import seconds_between, timestamp_ntz_literal

TARIFF_COLUMNS = ("ratecodeid", "trip_distance", "fare_amount")

_METERED_TRIP_FILTER = """ratecodeid = 1 AND fare_amount > 0 AND fare_amount <= 500
              AND trip_distance > 0 AND trip_distance <= 100 AND seconds BETWEEN 60 AND 10800"""

# Variables are scaled to integers before summing: hundredths of a mile, seconds and cents.
_VARIABLES = {
    "mile": ("rint(100D * trip_distance)", 100),
    "minute": ("seconds", 60),
    "fare": ("rint(100D * fare_amount)", 100),
}
_VARIABLE_PAIRS = list(combinations_with_replacement(_VARIABLES, 2))

# Distance and duration are treated as collinear when 1 - r ** 2 is within double-precision rounding error.
_COLLINEARITY_TOLERANCE = 1e-14


def fit_fare_model(facts: DataFrame, test_from: date) -> DataFrame:
    """Fit fare = intercept + per_mile * miles + per_minute * minutes to each service's standard-rate trips.

    Pickups before ``test_from`` form the training set and the rest form the test set. The coefficients and
    ``test_rmse`` are null when the training data has no unique least-squares solution.
    """
    moments = _compute_moments(facts, test_from)
    service_moments = moments.groupBy("service_type").agg(
        expr("max(moments) FILTER (WHERE is_training) AS train"),
        expr("max(moments) FILTER (WHERE NOT is_training) AS test"),
    )
    train, test = col("train"), col("test")
    intercept, per_mile, per_minute = _solve_least_squares(train)
    return service_moments.select(
        "service_type",
        expr("coalesce(train.trips, 0) AS train_rows"),
        expr("coalesce(test.trips, 0) AS test_rows"),
        intercept.alias("intercept"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        _root_mean_squared_error(test, intercept, per_mile, per_minute).alias(
            "test_rmse"
        ),
    )


def _solve_least_squares(m: Column) -> tuple[Column, Column, Column]:
    """Solve the two centred normal equations given the moments struct ``m``."""
    variance_product = m.mile_mile * m.minute_minute
    determinant = variance_product - m.mile_minute**2
    determinant = when(
        determinant > _COLLINEARITY_TOLERANCE * variance_product, determinant
    )
    per_mile = (
        m.mile_fare * m.minute_minute - m.minute_fare * m.mile_minute
    ) / determinant
    per_minute = (
        m.minute_fare * m.mile_mile - m.mile_fare * m.mile_minute
    ) / determinant
    return m.fare - per_mile * m.mile - per_minute * m.minute, per_mile, per_minute


def _root_mean_squared_error(
    m: Column, intercept: Column, per_mile: Column, per_minute: Column
) -> Column:
    """Compute the RMSE from the moments struct ``m``, which avoids a second pass over the test set."""
    residual_mean = m.fare - intercept - per_mile * m.mile - per_minute * m.minute
    fitted_var = (
        per_mile**2 * m.mile_mile
        + per_minute**2 * m.minute_minute
        + 2 * per_mile * per_minute * m.mile_minute
    )
    residual_var = (
        m.fare_fare
        + fitted_var
        - 2 * (per_mile * m.mile_fare + per_minute * m.minute_fare)
    )
    return sqrt(residual_mean**2 + greatest(residual_var, lit(0)))


def _compute_moments(facts: DataFrame, test_from: date) -> DataFrame:
    """Compute a ``moments`` struct per service and train/test split.

    The struct holds the ``trips`` count, means (e.g. ``mile``) and covariances (e.g. ``mile_fare``).
    The underlying sums are exact, so centring loses no precision.
    """
    trips = facts.withColumns(
        {
            "seconds": seconds_between("pickup_datetime", "dropoff_datetime"),
            "is_training": col("pickup_datetime") < timestamp_ntz_literal(test_from),
        }
    ).filter(_METERED_TRIP_FILTER)
    terms = {
        "trips": "1",
        **{name: name for name in _VARIABLES},
        **{f"{a}_{b}": f"{a} * {b}" for a, b in _VARIABLE_PAIRS},
    }
    # Per-partition sums fit in a bigint, which is fast; only the final aggregation needs wide decimals.
    sums = (
        trips.withColumns(
            {
                name: expr(f"bigint({scaled_sql})")
                for name, (scaled_sql, _) in _VARIABLES.items()
            }
        )
        .groupBy("service_type", "is_training", spark_partition_id())
        .agg(*(expr(f"sum({term}) AS {name}") for name, term in terms.items()))
        .groupBy("service_type", "is_training")
        .agg(
            *(expr(f"sum(CAST({name} AS DECIMAL(19, 0))) AS {name}") for name in terms)
        )
        .withColumn("trips", expr("bigint(trips)"))
    )
    scale = {name: factor for name, (_, factor) in _VARIABLES.items()}
    means = [f"double({name}) / trips / {scale[name]} AS {name}" for name in _VARIABLES]
    covariances = [
        f"double({a}_{b} * trips - {a} * {b}) / trips / trips / {scale[a] * scale[b]} AS {a}_{b}"
        for a, b in _VARIABLE_PAIRS
    ]
    return sums.selectExpr(
        "service_type",
        "is_training",
        f"struct(trips, {', '.join(means + covariances)}) AS moments",
    )
