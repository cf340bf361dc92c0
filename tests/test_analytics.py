from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cabstand.analytics import clusters, durations, queries, sql, tariff
from cabstand.feeds import GREEN, TIMESTAMP_TYPE
from cabstand.functions.sql import seconds
from cabstand.models.facts import trip_facts
from cabstand.models.inputs import read_taxi_facts
from cabstand.models.sql import ALL_FACTS_SQL, TRIP_FACTS_SQL, VALID_FARES_SQL
from cabstand.models.staging import stage_taxi
from tests.brute_force import all_pairs_shortest_paths, page_rank
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    create_raw_trips_df,
    run_sql,
    make_trip,
    collect_sorted_rows,
    create_zones_df,
)


def create_metered_facts_df(spark, *trips: tuple):
    """Build a trip facts DataFrame from (year, miles, minutes, fare) tuples."""
    rows = []
    for i, (year, miles, minutes, fare) in enumerate(trips):
        start = datetime(year, 6, 1) + timedelta(days=i)
        amounts = {"trip_distance": str(miles), "fare_amount": str(fare)}
        rows.append(
            make_trip(
                GREEN,
                start,
                start + timedelta(minutes=minutes),
                ratecodeid="1",
                **amounts,
            )
        )
    return trip_facts(
        {GREEN: stage_taxi(create_raw_trips_df(spark, GREEN, *rows), GREEN)},
        create_zones_df(spark),
    )


def test_approx_fare_percentiles_are_within_rank_error(spark, data_dir):
    periods = "unnest([strftime(pickup_datetime, '%Y-%m'), strftime(pickup_datetime, '%Y'), 'all'])"
    _, exact = run_sql(
        data_dir,
        f"""SELECT service_type, period, list(fare ORDER BY fare)
            FROM (SELECT *, {periods} AS period FROM ({VALID_FARES_SQL}) WHERE year IS NOT NULL) GROUP BY ALL""",
    )
    estimates = collect_sorted_rows(queries.approx_fare_percentiles(spark, data_dir))
    for (*period, fares), (*estimated_period, trip_count, pct90, pct95, pct97) in zip(
        sorted(exact), estimates, strict=True
    ):
        assert (period, len(fares)) == (
            estimated_period,
            trip_count,
        ) and pct90 <= pct95 <= pct97
        for p, estimate in ((0.9, pct90), (0.95, pct95), (0.97, pct97)):
            min_rank = max(math.floor((p - 0.001) * trip_count), 1)
            max_rank = min(math.ceil((p + 0.001) * trip_count) + 1, trip_count)
            assert fares[min_rank - 1] <= estimate <= fares[max_rank - 1]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """SELECT filename, count(*),
                  count(DISTINCT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)),
                  count(DISTINCT (pulocationid, dolocationid))
           FROM yellow_trips GROUP BY ROLLUP (filename) ORDER BY filename NULLS FIRST""",
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(queries.approx_distinct_trips(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_zone_pagerank_matches_brute_force(spark, data_dir):
    routes_sql = f"SELECT pickup_locationid, dropoff_locationid, count(*) FROM ({ALL_FACTS_SQL}) GROUP BY ALL"
    _, edges = run_sql(data_dir, routes_sql)
    _, known_zones = run_sql(
        data_dir, "SELECT locationid, zone FROM taxi_zones WHERE borough <> 'Unknown'"
    )
    scores = page_rank([zone_id for zone_id, _ in known_zones], edges)
    traffic = defaultdict(lambda: [0, 0])
    for source, target, trip_count in edges:
        traffic[source][0] += trip_count
        traffic[target][1] += trip_count
    expected = [
        (zone_id, name, *traffic[zone_id], float(scores[zone_id]))
        for zone_id, name in known_zones
    ]
    assert_same_rows(
        collect_sorted_rows(queries.zone_flow_rank(spark, data_dir)), expected
    )


def test_fastest_zone_paths_match_brute_force(spark, data_dir):
    _, edges = run_sql(data_dir, sql.ZONE_LEGS_SQL)
    direct_durations = {edge[:2]: edge[2] for edge in edges}
    expected = [
        (*path, direct_durations.get(path[:2]))
        for path in all_pairs_shortest_paths(edges)
    ]
    assert_same_rows(
        collect_sorted_rows(queries.fastest_zone_paths(spark, data_dir)), expected
    )


def test_fare_model_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.fare_model(spark, data_dir), data_dir, sql.FARE_MODEL_SQL
    )


def test_fare_model_recovers_exact_coefficients_and_evaluates_on_later_trips(spark):
    train_trips = [
        (2019, miles, minutes, 3 + 2 * miles + minutes / 2)
        for miles, minutes in ((1, 10), (2, 5), (4, 30))
    ]
    facts_df = create_metered_facts_df(
        spark, *train_trips, (2020, 1, 10, 11), (2020, 2, 10, 5)
    )
    assert collect_sorted_rows(tariff.fit_fare_model(facts_df, date(2020, 1, 1)))[0][
        1:
    ] == pytest.approx((3, 2, 3, 2, 0.5, 5))


@pytest.mark.parametrize(
    "points", [[], [(1, 5)], [(0.1, 3), (0.2, 6), (0.7, 21)], [(1, 5), (2, 5), (3, 5)]]
)
def test_fare_model_returns_nulls_when_underdetermined(spark, points):
    facts_df = create_metered_facts_df(
        spark,
        *((2019, miles, minutes, 9 + minutes) for miles, minutes in points),
        (2020, 1, 5, 9),
    )
    assert collect_sorted_rows(tariff.fit_fare_model(facts_df, date(2020, 1, 1))) == [
        ("Green", len(points), 1, None, None, None, None)
    ]


def test_duration_model_beats_baseline_on_held_out_trips(spark, sample_dir, warehouse):
    predictions = queries.trip_duration_model(
        spark, sample_dir, warehouse=warehouse
    ).collect()
    _, held_out = run_sql(
        sample_dir,
        f"""WITH timed AS (SELECT *, {seconds()} AS took FROM ({TRIP_FACTS_SQL}) WHERE took BETWEEN 60 AND 10800),
                 training AS (FROM timed WHERE pickup_datetime < '2021-01-01'),
                 medians AS (SELECT pickup_borough, dropoff_borough, median(took) AS usual FROM training GROUP BY ALL)
            SELECT service_type, pickup_datetime, pickup_locationid, dropoff_locationid, took,
                   coalesce(usual, (SELECT median(took) FROM training))
            FROM timed LEFT JOIN medians USING (pickup_borough, dropoff_borough)
            WHERE pickup_datetime >= '2021-01-01'""",
    )
    assert_same_rows([row[:5] for row in predictions], [row[:5] for row in held_out])
    assert all(0 < row.predicted_seconds < math.inf for row in predictions)
    model_mae, baseline_mae = (
        np.mean([abs(row[4] - row[5]) for row in rows])
        for rows in (predictions, held_out)
    )
    assert model_mae < 0.8 * baseline_mae
    assert collect_sorted_rows(warehouse.table("trip_duration_errors").read())[
        0
    ] == pytest.approx((len(predictions), model_mae, baseline_mae))


def test_saved_duration_model_scores_in_progress_trips(spark, awkward_dir, warehouse):
    durations.train_and_test(
        read_taxi_facts(spark, awkward_dir), date(2021, 1, 1), warehouse
    )
    columns = {
        "pickup_datetime": TIMESTAMP_TYPE,
        "pickup_locationid": "bigint",
        "dropoff_locationid": "bigint",
    }
    columns |= {"pickup_borough": "string", "dropoff_borough": "string"}
    in_progress_df = create_df(
        spark, columns, [("2030-01-01 04:00:00", 900, 901, "New", "Newer")]
    )
    (prediction,) = durations.predict_durations(
        in_progress_df, warehouse.table("trip_duration_model").read()
    ).collect()
    assert 60 <= prediction.predicted_seconds <= 10_800


def test_duration_model_does_not_leak_test_data_and_requires_training_data(
    spark, warehouse
):
    def train_and_predict(*trips):
        predictions_df = durations.train_and_test(
            create_metered_facts_df(spark, *trips), date(2021, 1, 1), warehouse
        )
        return collect_sorted_rows(predictions_df, "predicted_seconds")

    assert_same_rows(
        train_and_predict((2020, 1, 10, 9), (2021, 50, 170, 99)), [(600.0,)]
    )
    assert train_and_predict((2021, 1, 10, 9)) == []


def test_each_zone_is_assigned_to_nearest_centroid(spark, data_dir):
    _, pickups = run_sql(
        data_dir,
        f"""SELECT pickup_locationid, list(hour(pickup_datetime)) FROM ({ALL_FACTS_SQL})
            WHERE pickup_datetime IS NOT NULL GROUP BY ALL HAVING count(*) >= 24 ORDER BY 1""",
    )
    hourly_counts = np.array([np.bincount(hours, minlength=24) for _, hours in pickups])
    profiles = hourly_counts / hourly_counts.sum(axis=1, keepdims=True)
    zone_ids, trip_counts, peak_hours, labels, distances = map(
        np.array,
        zip(*collect_sorted_rows(queries.zone_demand_clusters(spark, data_dir))),
    )

    assert zone_ids.tolist() == [zone_id for zone_id, _ in pickups]
    assert (trip_counts == hourly_counts.sum(axis=1)).all() and (
        peak_hours == hourly_counts.argmax(axis=1)
    ).all()
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(zone_ids)), labels - 1]
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-6).all()


@pytest.mark.parametrize(
    "hours, expected", [([5, 5], [1, 1]), ([9, 5, 9, 7], [1, 2, 1, 3])]
)
def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, hours, expected):
    pickups = [
        (zone, f"2020-01-01 {hour:02d}:00:00") for zone, hour in enumerate(hours)
    ] * 24
    facts_df = create_df(
        spark,
        {"pickup_locationid": "bigint", "pickup_datetime": TIMESTAMP_TYPE},
        pickups,
    )
    result = collect_sorted_rows(clusters.cluster_zones_by_demand(facts_df))
    assert [row[3:] for row in result] == [(label, 0.0) for label in expected]
