"""Test sketch-based estimates against exact results."""

from pyspark.sql.functions import desc

from staylens.plans.estimates import sketches
from tests.support import rows_of


def test_distinct_counts_are_within_five_percent(spark, tables):
    exact = tables.query(
        """
        SELECT coalesce(folder_year::VARCHAR, 'all'), count(*), count(DISTINCT id),
            count(DISTINCT hotel_id), count(DISTINCT hotel_id || ',' || checkin)
        FROM bookings_typed GROUP BY ROLLUP (folder_year)
        """,
        "bookings_typed",
    )
    estimated = sketches.approx_profile_counts(spark, tables.data_dir)
    for actual, expected in zip(rows_of(estimated), rows_of(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(actual[2:], expected[2:]))


def test_saturated_sketches_ignore_duplicates_and_merge_across_selected_years(spark):
    bookings = spark.range(300_000).selectExpr(
        "int(2016 + id % 3) AS folder_year",
        "id DIV 2 AS id",
        "id % 7 AS hotel_id",
        "string(id) AS checkin",
    )
    duplicated_bookings = bookings.union(bookings.filter("hotel_id < 3"))
    duplicated_bookings = duplicated_bookings.repartition(3).sortWithinPartitions(
        desc("id")
    )
    years = [2016, 2018]
    baseline_estimates, estimates_with_duplicates = (
        rows_of(
            sketches.estimate_distinct(sketches.build_yearly_sketches(df), years).drop(
                "row_cnt"
            )
        )
        for df in (bookings.coalesce(1), duplicated_bookings)
    )
    assert baseline_estimates == estimates_with_duplicates
    scope, id_cnt, hotel_cnt, hotel_day_cnt = baseline_estimates[-1]
    assert (scope, hotel_cnt) == ("all", 7)
    assert abs(id_cnt / 150_000 - 1) < 0.05 and abs(hotel_day_cnt / 200_000 - 1) < 0.05


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, tables):
    stays = tables.query(
        """
        SELECT hotel_id, list(stay_days), list(avg_tmp)
        FROM kept_bookings WHERE stay_days IS NOT NULL GROUP BY ALL
        """,
        "kept_bookings",
    )
    values_by_hotel = {hotel_id: values for hotel_id, *values in rows_of(stays)}
    quantile_rows = sketches.approx_stay_quantiles(spark, tables.data_dir).collect()
    assert len(quantile_rows) == len(values_by_hotel)
    for hotel_id, stay_cnt, *estimates in quantile_rows:
        stay_days, temperatures = values_by_hotel[hotel_id]
        assert stay_cnt == len(stay_days)
        quantile_inputs = [
            (0.5, stay_days),
            (0.9, stay_days),
            (0.99, stay_days),
            (0.5, temperatures),
        ]
        for estimate, (q, values) in zip(estimates, quantile_inputs, strict=True):
            assert estimate in values
            assert sum(value < estimate for value in values) / stay_cnt <= q + 0.01
            assert sum(value <= estimate for value in values) / stay_cnt >= q - 0.01


def test_approx_busy_hotels_finds_all_heavy_hitters(spark, tables):
    count_sql = "SELECT hotel_id, count(*) FROM bookings_typed GROUP BY ALL"
    hotel_counts = tables.query(count_sql, "bookings_typed")
    exact_counts = dict(rows_of(hotel_counts))
    total = sum(exact_counts.values())
    heavy_hitters = sketches.approx_busy_hotels(spark, tables.data_dir).collect()
    assert {h for h, n in exact_counts.items() if n >= 0.001 * total} <= {
        row.hotel_id for row in heavy_hitters
    }
    for hotel_id, approx_cnt, total_cnt in heavy_hitters:
        assert total_cnt == total and exact_counts[hotel_id] >= 0.0008 * total
        assert abs(approx_cnt - exact_counts[hotel_id]) <= 0.0002 * total
