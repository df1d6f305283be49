"""Test ML models and sketches against brute-force results, held-out data and error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import assert_same_rows, create_df, records, collect_sorted
from wattledger.analytics import queries as analytics
from wattledger.analytics.sql import MODELS_SUBQUERY
from wattledger.cleaning.sql import PRICE_CHANGE_CLEAN
from wattledger.models import queries
from wattledger.models.cycles import cycle_accuracy, predict_cycles
from wattledger.models.ranges import predict_ranges, range_errors
from wattledger.models.segments import segment_market
from wattledger.runtime import materialize
from wattledger.settings import CYCLES

AXES = ("price_mid_npr", "battery_kwh", "range_for_chart")


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def log_features_by_kind(data_dir, columns):
    """Yield price-sorted models and log features per kind, requiring all features to be positive."""
    positive_filter = " AND ".join(f"{name} > 0" for name in columns)
    query = f"FROM {MODELS_SUBQUERY} WHERE {positive_filter} ORDER BY price_mid_npr, vehicle_key"
    for rows in group_rows(records(data_dir, query), "kind_code").values():
        yield rows, np.log([[float(row[name]) for name in columns] for row in rows])


def assign_split(model, is_labelled):
    return (
        "fill" if not is_labelled else "train" if model["vehicle_key"] % 5 else "test"
    )


def test_similar_models_match_brute_force_knn(spark, data_dir):
    actual = group_rows(
        queries.similar_models(spark, data_dir).collect(), "vehicle_key"
    )
    for models, points in log_features_by_kind(data_dir, AXES):
        for model, point in zip(models, points):
            distances = {
                other["vehicle_key"]: distance
                for other, distance in zip(
                    models, np.linalg.norm(points - point, axis=1)
                )
                if other["brand_name"] != model["brand_name"]
            }
            neighbours = sorted(
                actual.pop((model["vehicle_key"],), []), key=lambda row: row[:1:-1]
            )
            assert [row.position for row in neighbours] == list(
                range(1, len(neighbours) + 1)
            )
            assert len({row.similar_vehicle_key for row in neighbours}) == len(
                neighbours
            )
            expected_distances = pytest.approx(sorted(distances.values())[:5])
            assert [row.distance for row in neighbours] == expected_distances
            assert [
                distances[row.similar_vehicle_key] for row in neighbours
            ] == expected_distances
    assert not actual


def test_fair_prices_match_least_squares_fit(spark, data_dir):
    expected = []
    for models, log_features in log_features_by_kind(data_dir, (*AXES, "motor_kw")):
        design = np.column_stack([log_features[:, 1:], np.ones(len(log_features))])
        fair_prices = np.exp(
            design @ np.linalg.lstsq(design, log_features[:, 0])[0]
        ).tolist()
        for model, fair_price in zip(models, fair_prices) if len(models) >= 10 else ():
            key = model["vehicle_key"]
            kind = model["kind_code"]
            price = model["price_mid_npr"]
            expected.append((key, kind, price, fair_price, float(price) / fair_price))
    assert_same_rows(queries.fair_price_model(spark, data_dir).collect(), expected)


def test_segments_converge_and_beat_price_band_baseline(spark, data_dir):
    actual = {
        row.vehicle_key: row
        for row in queries.market_segments(spark, data_dir).collect()
    }
    for models, points in log_features_by_kind(data_dir, AXES):
        rows = [actual.pop(model["vehicle_key"]) for model in models]
        segments = np.array([row.segment for row in rows])
        num_segments = min(3, len(np.unique(points, axis=0)))
        assert set(segments) == set(range(1, num_segments + 1))
        centroids = np.array(
            [points[segments == n + 1].mean(axis=0) for n in range(num_segments)]
        )
        assert (np.diff(centroids[:, 0]) >= -1e-12).all()
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(points)), segments - 1]
        assert [row.distance for row in rows] == pytest.approx(
            assigned_distances, abs=1e-9
        )
        assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
        bands = [band for band in np.array_split(points, 3) if len(band)]
        assert (assigned_distances**2).sum() <= sum(
            ((b - b.mean(axis=0)) ** 2).sum() for b in bands
        ) + 1e-9
    assert not actual


@pytest.mark.parametrize(
    ("batteries", "segments"), [([5], 1), ([5, 6], 2), ([5, 6, 7, 8], 3)]
)
def test_no_empty_segments_with_mostly_duplicate_points(spark, batteries, segments):
    schema = """vehicle_key bigint, kind_code string, price_mid_npr decimal(14,2),
        battery_kwh int, range_km int, range_km_wltp_est int"""
    capacities = [5] * 60 + batteries
    models_df = create_df(
        spark,
        schema,
        *((n, "car", Decimal(9), b, 300) for n, b in enumerate(capacities)),
    )
    segment_by_key = dict(
        collect_sorted(segment_market(models_df), "vehicle_key", "segment")
    )
    assert set(segment_by_key.values()) == set(range(1, segments + 1))
    assert len({segment_by_key[key] for key in range(61)}) == 1


def test_predicts_valid_range_for_every_model_with_a_battery(spark, data_dir):
    models = records(data_dir, f"FROM {MODELS_SUBQUERY} WHERE battery_kwh > 0")
    actual = queries.range_gap_fill(spark, data_dir).collect()
    expected = [
        (
            m["vehicle_key"],
            m["kind_code"],
            assign_split(m, (m["range_km"] or 0) > 0),
            m["range_km"],
        )
        for m in models
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(0 < row.predicted_range_km < math.inf for row in actual)


def test_predicted_ranges_beat_the_baseline_on_held_out_models(spark, sample_dir):
    models = records(
        sample_dir, f"FROM {MODELS_SUBQUERY} WHERE battery_kwh > 0 AND range_km > 0"
    )
    predictions_df = queries.range_gap_fill(spark, sample_dir)
    predicted = dict(
        collect_sorted(predictions_df, "vehicle_key", "predicted_range_km")
    )
    errors, baseline_errors = [], []
    for rows in group_rows(models, "kind_code").values():
        train_km_per_kwh = [
            m["range_km"] / m["battery_kwh"] for m in rows if m["vehicle_key"] % 5
        ]
        for model in (m for m in rows if not m["vehicle_key"] % 5):
            baseline = model["battery_kwh"] * statistics.median(train_km_per_kwh)
            baseline_errors.append(float(abs(baseline - model["range_km"])))
            errors.append(
                abs(predicted[model["vehicle_key"]] - float(model["range_km"]))
            )
    assert np.mean(errors) < np.mean(baseline_errors)
    metrics = (
        queries.range_gap_fill_errors(spark, sample_dir).filter("role = 'test'").first()
    )
    assert metrics[1:] == pytest.approx(
        (len(errors), np.mean(errors), np.mean(baseline_errors))
    )


def cars_with_cycles(data_dir):
    cars = records(
        data_dir, f"FROM {MODELS_SUBQUERY} WHERE kind_code = 'car' AND range_km > 0"
    )
    for car in cars:
        cycle = str(car["range_cycle"]).upper()
        car["cycle"] = cycle if cycle in CYCLES else None
        car["role"] = assign_split(car, car["cycle"])
    return cars


def test_predicts_cycle_from_training_labels_for_every_car_with_a_range(
    spark, data_dir
):
    cars = cars_with_cycles(data_dir)
    actual = queries.range_cycle_classifier(spark, data_dir).collect()
    expected = [(car["vehicle_key"], car["role"], car["cycle"]) for car in cars]
    assert_same_rows([row[:3] for row in actual], expected)
    train_labels = {car["cycle"] for car in cars if car["role"] == "train"}
    assert {row.predicted_cycle for row in actual} <= train_labels


def test_predicted_cycles_match_or_beat_the_baseline_on_held_out_cars(
    spark, sample_dir
):
    cars = cars_with_cycles(sample_dir)
    train, test = (
        [car for car in cars if car["role"] == split] for split in ("train", "test")
    )
    predictions_df = queries.range_cycle_classifier(spark, sample_dir)
    predicted = dict(collect_sorted(predictions_df, "vehicle_key", "predicted_cycle"))

    def predict_baseline(car):
        peers = group_rows(train, "brand_name").get((car["brand_name"],), train)
        return min(statistics.multimode(peer["cycle"] for peer in peers))

    correct = sum(predicted[car["vehicle_key"]] == car["cycle"] for car in test)
    baseline_correct = sum(predict_baseline(car) == car["cycle"] for car in test)
    assert correct >= baseline_correct
    metrics = (
        queries.range_cycle_accuracy(spark, sample_dir).filter("role = 'test'").first()
    )
    assert metrics[1:] == (len(test), correct, baseline_correct)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    models_df = analytics.latest_catalog(spark, sample_dir)
    is_held_out = col("vehicle_key") % 5 == 0
    for predict, label_col, wrong_label, prediction_col in (
        (predict_ranges, "range_km", 1, "predicted_range_km"),
        (predict_cycles, "range_cycle", "ARA", "predicted_cycle"),
    ):
        corrupted_df = models_df.withColumn(
            label_col, when(is_held_out, wrong_label).otherwise(col(label_col))
        )
        assert_same_rows(
            *(
                collect_sorted(predict(df), "vehicle_key", prediction_col)
                for df in (models_df, corrupted_df)
            )
        )


@pytest.mark.parametrize("train_rows", [5, 29, 99, 1000])
def test_models_meet_baselines_within_tolerance_across_training_sizes(
    spark, samples, train_rows
):
    models_df = analytics.latest_catalog(spark, str(samples / "sf0.1"))
    labelled_df = models_df.filter(
        "kind_code = 'car' AND battery_kwh > 0 AND range_cycle IS NOT NULL"
    )
    train_df = (
        labelled_df.filter("vehicle_key % 5 > 0")
        .orderBy(F.hash("vehicle_key"))
        .limit(train_rows)
    )
    df = materialize(labelled_df.filter("vehicle_key % 5 = 0").union(train_df))
    range_metrics = range_errors(predict_ranges(df)).filter("role = 'test'").first()
    assert range_metrics.error_km <= 1.1 * range_metrics.baseline_error_km
    cycle_metrics = cycle_accuracy(predict_cycles(df)).filter("role = 'test'").first()
    assert (
        cycle_metrics.correct
        >= cycle_metrics.baseline_correct - 0.05 * cycle_metrics.models
    )


def test_predictions_are_null_without_training_rows(spark, small_dir):
    models_df = analytics.latest_catalog(spark, small_dir).filter("vehicle_key % 5 = 0")
    assert set(collect_sorted(predict_ranges(models_df), "predicted_range_km")) == {
        (None,)
    }
    assert set(collect_sorted(predict_cycles(models_df), "predicted_cycle")) == {
        (None,)
    }


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    priced_rows = records(
        data_dir, "FROM fact_catalog_snapshot WHERE price_mid_npr IS NOT NULL"
    )
    groups = group_rows(priced_rows, "as_of_date", "kind_code")
    for day, kind, count, *quantiles in analytics.approx_price_quantiles(
        spark, data_dir
    ).collect():
        prices = sorted(row["price_mid_npr"] for row in groups.pop((day, kind)))
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.1, 0.5, 0.9), quantiles):
            ranks = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )
    assert not groups


def test_cardinalities_are_within_five_percent(spark, data_dir):
    deliveries = group_rows(records(data_dir, PRICE_CHANGE_CLEAN), "as_of_date")
    cumulative_events = set()
    for day, row_count, *estimates in collect_sorted(
        analytics.approx_feed_cardinality(spark, data_dir)
    ):
        rows = deliveries.pop((day,))
        events = {row["natural_event_key"] for row in rows}
        vehicles = {row["natural_key"] for row in rows} - {None}
        cumulative_events |= events
        assert row_count == len(rows)
        exact_counts = [len(events), len(vehicles), len(cumulative_events)]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert not deliveries


def test_approx_most_repriced_is_within_error_bounds(spark, data_dir):
    rows = records(
        data_dir, f"FROM ({PRICE_CHANGE_CLEAN}) WHERE natural_key IS NOT NULL"
    )
    counts = Counter(row["natural_key"] for row in rows)
    total = len(rows)
    actual = analytics.approx_most_repriced(spark, data_dir).collect()
    frequent_keys = {key for key, count in counts.items() if count >= 0.002 * total}
    assert frequent_keys <= {row.natural_key for row in actual}
    for key, estimate, total_lines in actual:
        assert total_lines == total and counts[key] >= 0.001 * total
        assert abs(estimate - counts[key]) <= 0.001 * total
