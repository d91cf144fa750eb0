"""Test models against reference solutions, evaluate them on held-out data, and check for test set leakage."""

import math
import statistics
from collections import Counter

import numpy as np
import pytest

from landfall.models.allocation import allocate_incomplete_arrivals
from landfall.models.demand import fit_origin_demand_models
from landfall.models.destination import (
    evaluate_destination_model,
    predict_missing_destination,
)
from landfall.models.forecast import forecast_state_arrivals
from landfall.models.segments import segment_cities
from landfall.models.stay_length import evaluate_stay_model, predict_stay_length
from landfall.star.dataset import Dataset
from tests import brute_force
from tests.comparing import assert_tables_equal, sql_rows, sorted_tuples
from tests.made_up import STATES, make_arrival, make_edge_case_rows, city, day


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def reference_standardize(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0), values.std(axis=0), np.inf
    )


def test_allocation_converges_to_fixed_point(spark, folder):
    known_codes_sql = """
        SELECT if(origin_code::VARCHAR IN (SELECT country_code FROM country_codes), origin_code, NULL),
               if(i94addr IN (SELECT state_code FROM state_codes), i94addr, NULL)
        FROM typed_arrivals"""
    counts = Counter(sql_rows(folder, known_codes_sql, "typed_arrivals"))
    actual = sorted_tuples(allocate_incomplete_arrivals(spark, folder))
    assert all(row[2] == counts[row[:2]] for row in actual)
    assert {row[:2]: row[3] for row in actual} == pytest.approx(
        brute_force.allocation(counts, 100), rel=1e-8
    )


def test_demand_models_match_reference_ridge_regression(spark, folder):
    features_sql = """
        SELECT state_code, ln(sum(population)), coalesce(sum(foreign_born), 0) / sum(population),
               (SELECT ln(1 + count(*)) FROM airports_dimension
                WHERE state_code = c.state_code AND type = 'large_airport')
        FROM cities c SEMI JOIN state_codes USING (state_code)
        GROUP BY state_code HAVING sum(population) > 0"""
    state_features = {
        row[0]: row[1:]
        for row in sql_rows(folder, features_sql, "cities, airports_dimension")
    }
    counts = Counter(
        sql_rows(
            folder,
            "SELECT origin_code, state_code FROM usable_arrivals",
            "usable_arrivals",
        )
    )

    actual = sorted_tuples(fit_origin_demand_models(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(
        {origin for origin, state in counts if state in state_features}
    )
    for origin, arrival_count, *coefficients in actual:
        design_matrix = np.vstack(
            [
                np.c_[
                    np.ones(len(state_features)),
                    reference_standardize(np.array(list(state_features.values()))),
                ],
                np.eye(4)[1:],
            ]
        )
        targets = [math.log1p(counts[origin, state]) for state in state_features] + [
            0,
            0,
            0,
        ]
        assert arrival_count == sum(counts[origin, state] for state in state_features)
        assert coefficients == pytest.approx(
            np.linalg.lstsq(design_matrix, targets)[0], abs=1e-9
        )


def test_city_clustering_converges_with_low_inertia(spark, folder):
    complete_cities_sql = """
        SELECT * FROM cities
        WHERE population > 0 AND median_age IS NOT NULL AND veterans IS NOT NULL AND foreign_born IS NOT NULL"""
    cities = sorted(sql_rows(folder, complete_cities_sql, "cities"))
    actual = sorted(sorted_tuples(segment_cities(spark, folder)))
    assert [row[:2] for row in actual] == [row[:2] for row in cities]
    if not cities:
        return

    demographics = np.array([row[2:] for row in cities], float)
    features = reference_standardize(
        np.c_[
            demographics[:, 1], np.clip(demographics[:, 2:] / demographics[:, :1], 0, 1)
        ]
    )
    segments = np.array([row[2] for row in actual])
    distances = np.array([row[3] for row in actual])
    assert set(segments) == set(range(5))
    centroid_distances = np.linalg.norm(
        features[:, None]
        - [features[segments == segment].mean(axis=0) for segment in range(5)],
        axis=2,
    )
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(features)), segments], abs=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.98
    assert (
        len(features) < 100
        or np.square(distances).sum() <= 0.45 * np.square(features).sum()
    )


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, tables_of, kinds):
    cities = [city(city=f"Town {i}", median_age=30.0 + i % kinds) for i in range(8)]
    actual = segment_cities(spark, tables_of(cities=cities)).collect()
    assert len({row.segment for row in actual}) == kinds
    assert [row.distance for row in actual] == pytest.approx([0] * 8)


@pytest.mark.parametrize(
    ("tables", "allowed"), [("sample_tables", 1.05), ("large_sample_tables", 0.85)]
)
def test_forecast_error_is_within_allowed_ratio_of_mean_baseline(
    spark, request, tables, allowed
):
    data_dir = request.getfixturevalue(tables)
    daily_counts_sql = """
        SELECT state_code, arrival_date, count(*) FROM usable_arrivals WHERE year(arrival_date) = 2016 GROUP BY ALL"""
    daily_counts, train_totals = {}, Counter()
    for state, arrival_date, arrival_count in sql_rows(
        data_dir, daily_counts_sql, "usable_arrivals"
    ):
        daily_counts[state, arrival_date] = arrival_count
        train_totals[state] += arrival_count * (arrival_date.month < 12)

    rows = forecast_state_arrivals(spark, data_dir).collect()
    assert len({(row.state_code, row.day) for row in rows}) == len(rows) == 55 * 31
    assert [row.actual for row in rows] == [
        daily_counts.get((row.state_code, row.day), 0) for row in rows
    ]
    assert [row.baseline for row in rows] == pytest.approx(
        [train_totals[row.state_code] / 335 for row in rows]
    )
    squared_errors = {
        column: sum((row[column] - row.actual) ** 2 for row in rows)
        for column in ("forecast", "baseline")
    }
    assert squared_errors["forecast"] <= allowed * squared_errors["baseline"]


def test_december_actuals_do_not_leak_into_forecast(spark, tables_of, awkward_tables):
    spike_rows = [make_arrival(arrdate=day("2016-12-01") + i % 31) for i in range(500)]
    original_df = forecast_state_arrivals(spark, awkward_tables).drop("actual")
    assert all(0 <= row.forecast < math.inf for row in original_df.collect())
    perturbed_df = forecast_state_arrivals(
        spark, tables_of(arrivals=make_edge_case_rows()["arrivals"] + spike_rows)
    )
    assert_tables_equal(perturbed_df.drop("actual"), original_df)


def test_single_spike_is_not_treated_as_weekly_seasonality(spark, tables_of):
    steady_rows = [make_arrival(arrdate=day("2016-01-01") + i) for i in range(366)] * 10
    spike_rows = [make_arrival(arrdate=day("2016-11-20"))] * 2000
    forecast_df = forecast_state_arrivals(
        spark, tables_of(arrivals=steady_rows + spike_rows)
    ).where("state_code = 'AA'")
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx(
        [10] * 31, rel=0.05
    )


def test_destination_accuracy_meets_baseline_within_tolerance(spark, sample_tables):
    labelled_sql = """
        SELECT DISTINCT file_month, id, port_code, state_code FROM typed_arrivals JOIN state_codes USING (state_code)"""
    records = sql_rows(sample_tables, labelled_sql, "typed_arrivals")
    train_counts = Counter(
        key
        for month, _, port, state in records
        if month <= 10
        for key in {(port, state), (None, state)}
    )
    top_state_by_port = dict(
        sorted(train_counts, key=lambda key: (-train_counts[key], key[1]), reverse=True)
    )
    test_rows = [row for row in records if row[0] > 10]
    baseline_accuracy = statistics.mean(
        top_state_by_port.get(port, top_state_by_port[None]) == state
        for _, _, port, state in test_rows
    )

    result = evaluate_destination_model(Dataset(spark, sample_tables))
    predictions = {
        (row.file_month, row.id): row.predicted_state_code
        for row in result.predictions.collect()
    }
    model_accuracy = statistics.mean(
        predictions[row[:2]] == row[3] for row in test_rows
    )
    assert (result.model, result.baseline) == pytest.approx(
        (model_accuracy, baseline_accuracy)
    )
    assert model_accuracy >= baseline_accuracy - 0.03


def test_destination_model_learns_from_origin_feature(spark, tables_of):
    routes = [(101.0, "AA"), (101.0, "AA"), (102.0, "BB")]
    rows = [
        make_arrival(i94res=origin, i94addr=state, file_month=m)
        for origin, state in routes
        for m in [1] * 300 + [12]
    ]
    result = evaluate_destination_model(Dataset(spark, tables_of(arrivals=rows)))
    assert (result.model, result.baseline) == pytest.approx((1, 2 / 3))


def test_predicts_valid_state_for_held_out_and_unlabelled_rows_without_leakage(
    spark, tables_of, awkward_tables
):
    rows = make_edge_case_rows()["arrivals"]
    valid_states = STATES.values()
    original_df = predict_missing_destination(spark, awkward_tables)
    expected = {
        (
            row["file_month"],
            row["cicid"],
            row["i94addr"] if row["i94addr"] in valid_states else None,
        )
        for row in rows
        if row["file_month"] > 10 or row["i94addr"] not in valid_states
    }
    assert Counter(row[:3] for row in sorted_tuples(original_df)) == Counter(expected)
    assert all(
        row[3] in valid_states and 0 <= row[4] <= 1
        for row in sorted_tuples(original_df)
    )

    relabelled_rows = [
        row | {"i94addr": "FF"} if row["file_month"] > 10 else row for row in rows
    ]
    perturbed_df = predict_missing_destination(
        spark, tables_of(arrivals=relabelled_rows)
    )
    assert_tables_equal(
        perturbed_df.drop("actual_state_code"), original_df.drop("actual_state_code")
    )


def test_stay_model_beats_median_baseline(spark, sample_tables):
    completed_stays_sql = """
        SELECT DISTINCT file_month, id, departure_date - arrival_date FROM typed_arrivals
        WHERE departure_date >= arrival_date"""
    records = sql_rows(sample_tables, completed_stays_sql, "typed_arrivals")
    median_days = statistics.median(days for month, _, days in records if month <= 10)

    result = evaluate_stay_model(Dataset(spark, sample_tables))
    predictions = sorted_tuples(result.predictions)
    assert [row[:3] for row in predictions] == [row for row in records if row[0] > 10]
    model_error = statistics.mean(
        abs(math.log1p(row[3]) - math.log1p(row[2])) for row in predictions
    )
    baseline_error = statistics.mean(
        abs(math.log1p(median_days) - math.log1p(row[2])) for row in predictions
    )
    assert (result.model, result.baseline) == pytest.approx(
        (model_error, baseline_error)
    )
    assert model_error <= 0.9 * baseline_error


def test_departure_fields_do_not_leak_into_stay_prediction(spark, tables_of):
    train_rows = [
        row for row in make_edge_case_rows()["arrivals"] if row["file_month"] <= 10
    ]
    test_rows = [
        make_arrival(file_month=12),
        make_arrival(
            file_month=11, i94visa=None, i94res=999.0, i94bir=None, visatype="new"
        ),
    ]
    longer_stay_rows = [
        row | {"depdate": day("2016-12-24"), "matflag": None, "entdepd": "X"}
        for row in test_rows
    ]
    original_df, perturbed_df = (
        predict_stay_length(spark, tables_of(arrivals=train_rows + rows))
        for rows in (test_rows, longer_stay_rows)
    )
    assert [0 <= row.predicted_days < math.inf for row in original_df.collect()] == [
        True,
        True,
    ]
    assert_tables_equal(
        perturbed_df.drop("actual_days"), original_df.drop("actual_days")
    )


def test_models_predict_without_training_rows(spark, tables_of):
    data_dir = tables_of(
        arrivals=[make_arrival(cicid=1.0, file_month=12, i94addr=None)]
    )
    assert sorted_tuples(predict_missing_destination(spark, data_dir)) == [
        (12, 1, None, "AA", 1 / len(STATES))
    ]
    assert sorted_tuples(predict_stay_length(spark, data_dir)) == [(12, 1, 10, 0.0)]
    assert {
        row.forecast for row in forecast_state_arrivals(spark, data_dir).collect()
    } == {0}
