"""Tests that evaluate the models against simple baselines on held-out data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import expr

from staylens import Inputs
from staylens.models.demand import forecast_months, hotel_demand_forecast
from staylens.models.segments import hotel_segments
from staylens.models.stay_class import stay_class_model
from staylens.models.temperature_gaps import backtest_imputation, temperature_gap_model
from staylens.plans.hotels.commas import hotel_field_recovery
from tests.awkward import generate_edge_case_tables
from tests.support import (
    append_table_files,
    assert_same_rows,
    make_booking,
    hotel,
    hotel_value,
    make_messages,
    rows_of,
)

PLAUSIBLE_DAYS = "calendar_weather WHERE abs(avg_tmp) <= 90"


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def compute_centroid(vectors) -> list[float]:
    return [statistics.fmean(values) for values in zip(*vectors)]


def test_segments_converge_with_sse_no_worse_than_modal_class_baseline(spark, tables):
    class_shares = tables.query(
        """
        SELECT hotel_id, avg(COLUMNS('stay_cnt'))
        FROM kept_bookings GROUP BY hotel_id HAVING count(*) >= 20
        """,
        "kept_bookings",
    )
    features = {hotel_id: vector for hotel_id, *vector in rows_of(class_shares)}
    assignments = hotel_segments(spark, tables.data_dir).collect()
    assert sorted(row.hotel_id for row in assignments) == sorted(features)

    segments = group_by_key(
        (row.segment, features[row.hotel_id]) for row in assignments
    )
    centroids = {
        segment: compute_centroid(members) for segment, members in segments.items()
    }
    assert set(centroids) <= set(range(5))
    for row in assignments:
        distances = {
            segment: math.dist(features[row.hotel_id], centroid)
            for segment, centroid in centroids.items()
        }
        assert row.distance == pytest.approx(distances[row.segment], abs=1e-9)
        assert row.distance <= min(distances.values()) + 0.001
    baseline_groups = group_by_key(
        (vector.index(max(vector)), vector) for vector in features.values()
    ).values()
    baseline_sse = sum(
        math.dist(vector, compute_centroid(group)) ** 2
        for group in baseline_groups
        for vector in group
    )
    assert sum(row.distance**2 for row in assignments) <= baseline_sse + 1e-9


def test_stay_class_model_beats_per_hotel_mode_baseline(spark, sample):
    training_sql = """
        SELECT hotel_id, stay_type FROM stay_classes WHERE folder_year = 2016 AND stay_type > 0
    """
    training_rows = rows_of(sample.query(training_sql, "stay_classes"))
    global_mode = statistics.mode(label for _, label in training_rows)
    baseline = {
        h: min(statistics.multimode(labels))
        for h, labels in group_by_key(training_rows).items()
    }
    predictions = (
        stay_class_model(spark, sample.data_dir).filter("stay_type > 0").collect()
    )
    correct_cnt = sum(row.predicted_type == row.stay_type for row in predictions)
    assert correct_cnt > sum(
        baseline.get(row.hotel_id, global_mode) == row.stay_type for row in predictions
    )


def test_predictions_cover_all_test_bookings_without_checkout_leakage(
    spark, awkward, tmp_path
):
    predictions_df = stay_class_model(spark, awkward.data_dir)
    holdout_sql = """
        SELECT folder_year, id, hotel_id, checkin, stay_type
        FROM stay_classes WHERE folder_year <> 2016
    """
    assert_same_rows(
        predictions_df.drop("predicted_type"),
        awkward.query(holdout_sql, "stay_classes"),
    )
    assert {row.predicted_type for row in predictions_df.collect()} <= {1, 2, 3, 4}

    masked_bookings = [
        row if row["folder_year"] == 2016 else row | {"srch_co": None}
        for row in generate_edge_case_tables()["bookings"]
    ]
    masked_predictions_df = stay_class_model(
        spark, append_table_files(tmp_path, bookings=masked_bookings)
    )
    assert_same_rows(
        masked_predictions_df.drop("stay_type"), predictions_df.drop("stay_type")
    )


def test_stay_class_model_predicts_default_without_training_rows(spark, tmp_path):
    data_dir = append_table_files(tmp_path, bookings=[make_booking(year=2017)])
    assert stay_class_model(spark, data_dir).first().predicted_type == 1


def test_temperature_imputation_beats_nearest_reading_baseline(spark, sample):
    training_sql = (
        f"SELECT hotel_id, day, avg_tmp FROM {PLAUSIBLE_DAYS} AND day(day) % 10 > 0"
    )
    readings = rows_of(sample.query(training_sql, "calendar_weather"))
    readings_by_hotel = group_by_key(
        (hotel_id, reading) for hotel_id, *reading in readings
    )
    predictions = temperature_gap_model(spark, sample.data_dir).collect()
    model_error = baseline_error = 0.0
    for hotel_id, day_text, actual, predicted in predictions:
        if hotel_id in readings_by_hotel:
            holdout_day = date.fromisoformat(day_text)
            *_, nearest = min(
                (abs(day - holdout_day), day, value)
                for day, value in readings_by_hotel[hotel_id]
            )
            model_error = model_error + abs(predicted - actual)
            baseline_error = baseline_error + abs(nearest - actual)
    assert model_error < 0.9 * baseline_error


def test_imputation_covers_all_holdout_days_without_target_leakage(spark, tables):
    inputs = Inputs.from_tables(spark, tables.data_dir)
    predictions_df = backtest_imputation(inputs.weather, inputs.hotels)
    holdout_sql = f"SELECT * EXCLUDE day FROM {PLAUSIBLE_DAYS} AND day(day) % 10 = 0"
    assert_same_rows(
        predictions_df.drop("predicted_tmp"),
        tables.query(holdout_sql, "calendar_weather"),
    )
    assert all(math.isfinite(row.predicted_tmp) for row in predictions_df.collect())

    perturbed_temperature = expr("if(day_text LIKE '%0', -avg_tmp, avg_tmp)")
    perturbed_weather_df = inputs.weather.withColumn("avg_tmp", perturbed_temperature)
    perturbed_predictions_df = backtest_imputation(perturbed_weather_df, inputs.hotels)
    assert rows_of(perturbed_predictions_df.drop("avg_tmp")) == rows_of(
        predictions_df.drop("avg_tmp")
    )


def test_imputation_falls_back_to_city_then_global_mean(spark, tmp_path):
    readings = ["1,2016-06-09,20", "4,2016-06-09,0", "2,2016-06-10,7", "3,2016-06-10,7"]
    data_dir = append_table_files(
        tmp_path,
        hotel_messages=make_messages([hotel(1), hotel(2)]),
        weather_messages=make_messages(readings),
    )
    predictions_df = temperature_gap_model(spark, data_dir).select(
        "hotel_id", "predicted_tmp"
    )
    assert rows_of(predictions_df) == [(2, 20.0), (3, 10.0)]


def test_forecast_covers_twelve_months_per_hotel_without_lookahead(spark, tables):
    checkin_months_sql = """
        SELECT hotel_id, year(checkin_day), month(checkin_day) FROM classed_bookings WHERE is_plain
    """
    counts = Counter(rows_of(tables.query(checkin_months_sql, "classed_bookings")))
    forecast_df = hotel_demand_forecast(spark, tables.data_dir)
    assert sorted(rows_of(forecast_df.drop("forecast_cnt"))) == [
        (hotel_id, month, counts[hotel_id, 2016, month], counts[hotel_id, 2017, month])
        for hotel_id in sorted(
            {hotel_id for hotel_id, year, _ in counts if year == 2016}
        )
        for month in range(1, 13)
    ]
    assert all(0 <= row.forecast_cnt < math.inf for row in forecast_df.collect())
    history_df = Inputs.from_tables(spark, tables.data_dir).bookings.filter(
        "checkin < '2017'"
    )
    assert_same_rows(
        forecast_months(history_df, 2016).drop("actual_cnt"),
        forecast_df.drop("actual_cnt"),
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    error_exprs = (
        expr(f"sum(abs({column} - actual_cnt))")
        for column in ("forecast_cnt", "last_year_cnt")
    )
    model_error, baseline_error = (
        hotel_demand_forecast(spark, sample.data_dir).agg(*error_exprs).first()
    )
    assert model_error < baseline_error


def test_fields_with_commas_are_recovered_exactly(spark, tmp_path):
    # Synthetic hotels, serialised without escaping so embedded commas produce malformed records.
    rng = random.Random(8)
    names = ["Inn", "Lodge, The", "Bed,Board", "A, B, C", ""]
    locations = [("XA", "Town"), ("XB", ""), ("XA", "Port, Old"), ("XC", "Lone, Far")]
    addresses = [
        "1 Road",
        "1 Road, 7",
        "1 Road,Wing, Door 2",
        '"2 Lane, Block 5", 7',
        "",
    ]
    hotels = [
        (0, "Inn", *location, "1 Road", 1.5, 2.5, "2401") for location in locations[:2]
    ]
    for hotel_id in range(1, 200):
        location = rng.choice(locations)
        name = rng.choice(names[:2] if location[0] == "XC" else names)
        hotels.append(
            (hotel_id, name, *location, rng.choice(addresses), -170.25, 12.5, "2401")
        )
    values = [hotel_value(",".join(map(str, fields))) for fields in hotels]

    data_dir = append_table_files(tmp_path, hotel_messages=make_messages(values))
    recovered = hotel_field_recovery(spark, data_dir).collect()
    hotels_with_commas = [fields for fields in hotels if "," in "".join(fields[1:5])]
    assert sorted(row[2:-1] for row in recovered) == hotels_with_commas
    assert {row.evidence for row in recovered} == {
        "known_city",
        "known_country",
        "layout",
    }


def test_field_recovery_preserves_text_and_extracts_country_codes(spark, sample):
    parsed_sql = "SELECT msg_partition, msg_offset, fields FROM screened_hotels WHERE reason IS NULL"
    records = {
        row[:2]: row[2] for row in rows_of(sample.query(parsed_sql, "screened_hotels"))
    }
    recovered = hotel_field_recovery(spark, sample.data_dir).collect()
    malformed_positions = {
        position for position, fields in records.items() if len(fields) > 8
    }
    assert malformed_positions <= {row[:2] for row in recovered}
    for row in recovered:
        assert ",".join(row[3:7]).rstrip(",") == ",".join(
            records[row[:2]][1:-3]
        ).rstrip(",")
        assert len(row.country) == 2
