"""Trip duration prediction from features available at pickup time.

Log duration is modelled as a sum of effects, fitted from coarsest to finest. Each effect is the mean residual
of the preceding terms, shrunk toward zero for groups with few trips. Unseen routes therefore fall back to
their zone and borough effects, and predictions are always positive.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, expr, lit, log, median

from cabstand.functions.times import (
    calendar_part,
    seconds_between,
    timestamp_ntz_literal,
)
from cabstand.operators.frames import create_small_dataframe, union_all
from cabstand.operators.lookups import broadcast_if_small
from cabstand.storage.scratch import materialize
from cabstand.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_BOROUGH_COLUMNS = ("pickup_borough", "dropoff_borough")
_ROUTE_COLUMNS = ("pickup_locationid", "dropoff_locationid")


@dataclass(frozen=True)
class ModelTerm:
    """A model term with one effect per ``keys`` group, shrunk by ``prior_trips`` pseudo-observations of zero."""

    name: str
    keys: tuple[str, ...]
    prior_trips: int

    def effect(self, residual_sum: Column, trip_count: Column) -> Column:
        return residual_sum / (trip_count + self.prior_trips)


_HOUR_TERM = ModelTerm("hour", ("pickup_hour",), 20)
_LOCATION_TERMS = (
    ModelTerm("boroughs", (*_BOROUGH_COLUMNS, "same_zone"), 2),
    ModelTerm("origin", ("pickup_locationid", "dropoff_borough"), 10),
    ModelTerm("destination", ("dropoff_locationid", "pickup_borough"), 10),
    ModelTerm("zone_pair", ("lower_locationid", "higher_locationid"), 1),
)
_TERMS = (_HOUR_TERM, *_LOCATION_TERMS)


def _with_route_features(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "pickup_locationid = dropoff_locationid AS same_zone",
        "least(pickup_locationid, dropoff_locationid) AS lower_locationid",
        "greatest(pickup_locationid, dropoff_locationid) AS higher_locationid",
    )


def _with_pickup_hour(trips: DataFrame) -> DataFrame:
    return trips.withColumn("pickup_hour", calendar_part("pickup_datetime", "hour"))


def fit_duration_model(train_df: DataFrame) -> DataFrame:
    """Fit the model to ``actual_seconds`` and return one ``effect`` row per ``term`` and key combination.

    Trips are scanned once and aggregated by route and hour. All later steps use those aggregates, whose size
    is bounded by the number of zones.
    """
    aggregates = materialize(
        _with_pickup_hour(train_df)
        .groupBy(*_ROUTE_COLUMNS, *_BOROUGH_COLUMNS, "pickup_hour")
        .agg(
            count("*").alias("trips"), F.sum(log("actual_seconds")).alias("unexplained")
        )
    )
    global_mean = aggregates.selectExpr("sum(unexplained) / sum(trips)").first()[0]
    aggregates = aggregates.withColumn(
        "unexplained", col("unexplained") - col("trips") * global_mean
    )
    hour_effects = aggregates.groupBy(*_HOUR_TERM.keys).agg(
        _HOUR_TERM.effect(F.sum("unexplained"), F.sum("trips")).alias("effect")
    )
    route_residuals = (
        aggregates.join(hour_effects, list(_HOUR_TERM.keys))
        .groupBy(*_ROUTE_COLUMNS, *_BOROUGH_COLUMNS)
        .agg(
            expr("sum(trips) AS trips"),
            expr("sum(unexplained - trips * effect) AS unexplained"),
        )
    )
    effects_by_term = {
        _HOUR_TERM: hour_effects,
        **_fit_location_effects(route_residuals),
    }
    term_dfs = [
        df.withColumn("term", lit(term.name)) for term, df in effects_by_term.items()
    ]
    intercept = create_small_dataframe(
        train_df.sparkSession,
        [("overall", global_mean)],
        {"term": "string", "effect": "double"},
    )
    return union_all([intercept, *term_dfs], fill_missing=True)


def _fit_location_effects(routes: DataFrame) -> dict[ModelTerm, DataFrame]:
    routes = _with_route_features(routes)
    for term in _LOCATION_TERMS:
        window = Window.partitionBy(*term.keys)
        routes = routes.withColumn(
            term.name,
            term.effect(F.sum("unexplained").over(window), F.sum("trips").over(window)),
        )
        routes = routes.withColumn(
            "unexplained", expr(f"unexplained - trips * {term.name}")
        )
    fitted_df = materialize(routes)
    return {
        term: fitted_df.groupBy(*term.keys).agg(F.max(term.name).alias("effect"))
        for term in _LOCATION_TERMS
    }


def predict_durations(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` based on pickup time, zones and boroughs.

    Returns an empty DataFrame if the model was fitted on an empty training set.
    """
    intercept = model.filter("term = 'overall'").agg(F.max("effect")).first()[0]
    if intercept is None:
        return trips.limit(0).withColumn("predicted_seconds", lit(None).cast("double"))
    lookup_df = broadcast_if_small(model)
    scored_df = _with_route_features(_with_pickup_hour(trips))
    for term in _TERMS:
        effects = lookup_df.filter(f"term = '{term.name}'").selectExpr(
            *term.keys, f"effect AS {term.name}_effect"
        )
        scored_df = scored_df.join(effects, list(term.keys), "left")
    total_effect = expr(
        " + ".join(f"coalesce({term.name}_effect, 0)" for term in _TERMS)
    )
    return scored_df.select(
        *trips.columns, exp(total_effect + intercept).alias("predicted_seconds")
    )


def compute_prediction_errors(scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of a baseline (the training median per borough pair)."""
    # Durations are capped at three hours, so the built-in median only has to buffer a few distinct values.
    grouped = train_df.groupingSets([_BOROUGH_COLUMNS, []], *_BOROUGH_COLUMNS)
    medians = materialize(
        grouped.agg(median("actual_seconds").alias("baseline_seconds"))
    )
    global_median = (
        medians.filter("pickup_borough IS NULL")
        .agg(F.max("baseline_seconds"))
        .first()[0]
    )
    baseline = coalesce("baseline_seconds", lit(global_median))
    return scored_df.join(
        broadcast_if_small(medians), list(_BOROUGH_COLUMNS), "left"
    ).agg(
        count("*").alias("test_rows"),
        expr("avg(abs(actual_seconds - predicted_seconds)) AS model_error"),
        avg(F.abs(col("actual_seconds") - baseline)).alias("baseline_error"),
    )


def train_and_test(
    facts: DataFrame, test_from: date, warehouse: Warehouse
) -> DataFrame:
    """Train on trips before ``test_from`` and return predictions for the remaining trips.

    Only trips lasting between one minute and three hours are used. Writes the model to
    ``trip_duration_model`` and its test error to ``trip_duration_errors``.
    """
    durations_df = facts.withColumn(
        "actual_seconds", seconds_between("pickup_datetime", "dropoff_datetime")
    )
    trips = materialize(
        durations_df.filter("actual_seconds BETWEEN 60 AND 10800").select(
            "service_type",
            "pickup_datetime",
            *_ROUTE_COLUMNS,
            *_BOROUGH_COLUMNS,
            "actual_seconds",
        )
    )
    is_training = col("pickup_datetime") < timestamp_ntz_literal(test_from)
    model = warehouse.table("trip_duration_model").replace(
        fit_duration_model(trips.filter(is_training))
    )
    scored_df = predict_durations(trips.filter(~is_training), model)
    errors = warehouse.table("trip_duration_errors").replace(
        compute_prediction_errors(scored_df, trips.filter(is_training))
    )
    logger.info("mean absolute errors in seconds: %s", errors.first().asDict())
    return scored_df.drop(*_BOROUGH_COLUMNS)
