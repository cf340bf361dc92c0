"""Warehouse build: staging views, data quality checks, and the tables gated on those checks."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cabstand.feeds import FHV, GREEN, YELLOW, Feed
from cabstand.models import marts
from cabstand.models.catalog import with_model_comments, store_model
from cabstand.models.facts import fhv_facts, trip_facts
from cabstand.models.staging import stage_taxi, create_staging_view
from cabstand.models.zones import zone_dimension
from cabstand.operators.frames import create_small_dataframe, union_all
from cabstand.quality.checks import ERROR, WARN
from cabstand.quality.staged_feeds import CHECKED_COLUMNS, build_quality_report
from cabstand.storage.scratch import materialize, scratch_scope
from cabstand.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableModel:
    """A table in the build graph. ``compute`` takes one DataFrame per entry of ``parents``, in order.

    If ``stored`` is false, the model is an intermediate aggregate that exists only during the build. It must
    have a single parent, whose rows it counts in a ``trips`` column.
    """

    parents: tuple[str, ...]
    compute: Callable[..., DataFrame]
    stored: bool = True


def _build_taxi_facts(
    green: DataFrame, yellow: DataFrame, zones: DataFrame
) -> DataFrame:
    return trip_facts({GREEN: green, YELLOW: yellow}, zones)


VIEWS = {"stage_green": GREEN, "stage_yellow": YELLOW, "stage_fhv": FHV}

# Topological order: every table is listed after its parents.
_BUILD_STEPS = {
    "zone_dimension": TableModel(("zone_lookup",), zone_dimension),
    "trip_facts": TableModel(
        ("stage_green", "stage_yellow", "zone_dimension"), _build_taxi_facts
    ),
    "fhv_facts": TableModel(("stage_fhv", "zone_dimension"), fhv_facts),
    "trip_totals": TableModel(("trip_facts",), marts.trip_totals, stored=False),
    "quarterly_revenue": TableModel(
        ("trip_totals",), marts.quarterly_revenue_of_totals
    ),
    "monthly_fare_percentiles": TableModel(
        ("trip_totals",), partial(marts.monthly_fare_percentiles, weight="trips")
    ),
    "route_travel_time_p90": TableModel(
        ("fhv_facts", "zone_dimension"), marts.route_travel_time_p90
    ),
}
TABLES = {name: model for name, model in _BUILD_STEPS.items() if model.stored}

_SUMMARY_COLUMNS = {
    "model": "string",
    "kind": "string",
    "status": "string",
    "row_count": "bigint",
}


def with_ancestors(model: str) -> set[str]:
    """Return the names of the model and all its upstream dependencies."""
    parents = _BUILD_STEPS[model].parents if model in _BUILD_STEPS else ()
    return {model}.union(*map(with_ancestors, parents))


@scratch_scope()
def build_models(
    warehouse: Warehouse,
    raw: Mapping[Feed, DataFrame],
    zones: DataFrame,
    select: str | None = None,
    test_run: bool = False,
) -> DataFrame:
    """Build all models, or ``select`` and its ancestors, and return each model's status and row count.

    Check results are written to ``quality_report``. If a check fails with error severity, tables downstream of
    its view are skipped and keep their previous contents. ``test_run`` limits the rows in every staging view.
    """
    if select is not None and select not in {*VIEWS, *TABLES}:
        raise ValueError(
            f"there is no model {select!r}; choose from {[*VIEWS, *TABLES]}"
        )
    selected_models = with_ancestors(select) if select else {*VIEWS, *_BUILD_STEPS}
    if missing_services := [
        feed.service
        for name, feed in VIEWS.items()
        if name in selected_models and feed not in raw
    ]:
        raise ValueError(
            f"there are no raw trips of {', '.join(missing_services)} to build from"
        )
    built_dfs = {
        name: create_staging_view(raw[feed], feed, test_run)
        for name, feed in VIEWS.items()
        if name in selected_models
    }
    for name, df in built_dfs.items():
        warehouse.replace_view(name, with_model_comments(name, df))
    built_dfs["zone_lookup"] = warehouse.table("zone_lookup").replace(zones)

    staged_dfs = {}
    for name in sorted(selected_models & {"stage_green", "stage_yellow"}):
        feed = VIEWS[name]
        if "trip_facts" in selected_models or test_run:
            # Materialize so the feed is deduplicated once and the facts use exactly the rows that were checked.
            staged_dfs[feed] = built_dfs[name] = materialize(built_dfs[name])
        else:
            staged_dfs[feed] = stage_taxi(raw[feed], feed, CHECKED_COLUMNS)
    check_results = (
        _run_checks(warehouse, staged_dfs, built_dfs["zone_lookup"])
        if staged_dfs
        else []
    )
    blocked_models = {
        result.model for result in check_results if result.status == ERROR
    }
    known_counts = {result.model: result.rows_checked for result in check_results}

    for name, model in _BUILD_STEPS.items():
        if name in selected_models and blocked_models.intersection(model.parents):
            blocked_models.add(name)
        elif name in selected_models:
            df = model.compute(*(built_dfs[parent] for parent in model.parents))
            if model.stored:
                built_dfs[name] = store_model(warehouse, name, df)
            else:
                (fact_table_name,) = model.parents
                built_dfs[name], known_counts[fact_table_name] = _materialize_totals(df)

    model_names = [name for name in (*VIEWS, *TABLES) if name in selected_models]
    return union_all(
        _build_model_summary(
            warehouse.spark, name, built_dfs.get(name), known_counts.get(name)
        )
        for name in model_names
    )


def _run_checks(
    warehouse: Warehouse, staged_dfs: Mapping[Feed, DataFrame], zones: DataFrame
) -> list[Row]:
    results = (
        warehouse.table("quality_report")
        .replace(build_quality_report(staged_dfs, zones))
        .collect()
    )
    for result in results:
        level = {ERROR: logging.ERROR, WARN: logging.WARNING}.get(
            result.status, logging.INFO
        )
        logger.log(
            level,
            "%s, %s: %d failures",
            result.model,
            result.check_name,
            result.failures,
        )
    return results


def _materialize_totals(totals_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the totals in scratch storage and return them with the number of fact rows they aggregate."""
    observation = Observation()
    materialized_df = materialize(
        totals_df.observe(observation, F.sum("trips").alias("trips"))
    )
    return materialized_df, observation.get["trips"] or 0


def _build_model_summary(
    spark: SparkSession, name: str, df: DataFrame | None, known_count: int | None
) -> DataFrame:
    """Return a model's build summary row, counting ``df`` unless the count is known or the model was skipped."""
    labels = (
        name,
        "view" if name in VIEWS else "table",
        "skipped" if df is None else "built",
    )
    if df is None or known_count is not None:
        return create_small_dataframe(spark, [(*labels, known_count)], _SUMMARY_COLUMNS)
    return df.select(*map(lit, labels), count("*")).toDF(*_SUMMARY_COLUMNS)
