from datetime import date
from math import inf, log, nan, sqrt

import pytest
from pyspark.sql import functions as F

from demandcycles.functions import measures, names, vectors, weeks


def evaluate(spark, expression, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_week_start_truncates_dates_to_monday(spark):
    days = [date(2021, 3, day) for day in range(15, 22)]
    assert {weeks.monday_of(day) for day in days} == {date(2021, 3, 15)}
    assert set(evaluate(spark, weeks.week_start("x"), days, "date")) == {
        date(2021, 3, 15)
    }
    assert weeks.monday_of(date(2021, 1, 3), -1) == date(2020, 12, 21)


def test_invalid_week_reason_flags_non_mondays_and_nulls(spark):
    days = [date(1969, 12, 29), date(2021, 3, 16), None]
    assert evaluate(spark, weeks.invalid_week_reason("x"), days, "date") == [
        None,
        "not_monday",
        "null_week",
    ]


def test_week_sequence_starts_on_monday_and_can_be_empty(spark):
    end_dates = [date(2016, 1, 3), date(2016, 1, 17)]
    assert evaluate(
        spark, weeks.week_sequence(date(2016, 1, 1), F.col("x")), end_dates, "date"
    ) == [
        [],
        [date(2016, 1, 4), date(2016, 1, 11)],
    ]


def test_parse_week_accepts_only_valid_dates_in_supported_formats(spark):
    # Synthetic test data; the invalid strings are intentionally malformed.
    valid = ["2020-02-29", "2020-02-29 00:00:00"]
    invalid = [
        "2019-02-29",
        "2020-2-29",
        "29.02.2020",
        " 2020-02-29",
        "2020-02-29\n",
        "2020-02-29 01:00:00",
        "0000-01-03",
        None,
    ]
    assert evaluate(spark, weeks.parse_week("x"), valid + invalid, "string") == [
        date(2020, 2, 29)
    ] * 2 + [None] * len(invalid)


def test_calendar_parts_use_calendar_date_not_iso_week(spark):
    parts = F.struct(*weeks.calendar_parts("x").values())
    assert tuple(evaluate(spark, parts, [date(2021, 1, 1)], "date")[0]) == (
        date(2020, 12, 28),
        2021,
        1,
        1,
    )


def test_day_range_is_inclusive_and_can_span_year_boundary(spark):
    days = [
        date(2019, 11, 30),
        date(2019, 12, 1),
        date(2019, 12, 31),
        date(2020, 1, 21),
        date(2020, 1, 22),
    ]
    assert evaluate(spark, weeks.in_day_range("x", weeks.DECEMBER), days, "date") == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert evaluate(spark, weeks.in_day_range("x", weeks.HOLIDAYS), days, "date") == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_non_finite_values(spark):
    values = [-1.5, nan, inf, -inf, None]
    x = F.col("x")
    assert evaluate(spark, measures.finite_or_zero(x), values, "double") == [
        -1.5,
        0,
        0,
        0,
        0,
    ]
    assert evaluate(spark, measures.finite_or_null(x), values, "double") == [
        -1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, measures.nan_to_null(x), values, "double") == [
        -1.5,
        None,
        inf,
        -inf,
        None,
    ]


def test_out_of_stock_week_policies(spark):
    totals_df = spark.createDataFrame(
        [(20.0, 10), (0.0, 0), (5.0, 0), (-4.0, 4)],
        "qty_capped double, num_instock_items long",
    )
    result_df = totals_df.select(
        measures.target_value("log_sales_norm"),
        measures.target_value("log_sales_norm", idle_as_zero=True),
        measures.demand_feature(),
    )
    normal_case, *edge_cases = map(tuple, result_df.collect())
    assert normal_case == pytest.approx([log(3)] * 3)
    assert edge_cases == [(None, 0, 0), (None, None, 0), (None, None, 0)]


def test_inverse_transform_applies_only_to_log_targets(spark):
    x = F.col("x")
    assert evaluate(
        spark, measures.to_original_scale("log_sales", x), [log(3)], "double"
    ) == pytest.approx([2])
    assert evaluate(spark, measures.to_original_scale("sales", x), [3.0], "double") == [
        3
    ]
    with pytest.raises(ValueError, match="unknown target"):
        measures.target_value("profit")


def test_correlation_distance_handles_rounding_error_and_propagates_null(spark):
    distance = measures.correlation_distance(F.col("x"))
    assert evaluate(spark, distance, [1 + 1e-15, 0.0, -1.0, None], "double") == [
        0,
        sqrt(2),
        2,
        None,
    ]


def test_category_key_and_cluster_label(spark):
    assert evaluate(
        spark, names.category_key("x", F.lit(None)), ["Pflege", None], "string"
    ) == ["Pflege_", "_"]
    assert evaluate(spark, names.cluster_label(F.col("x")), [3], "int") == [
        "SEAS_CLUSTER3"
    ]


def test_array_arithmetic(spark):
    assert evaluate(
        spark, vectors.array_mean("x"), [[1.0, 4.0], []], "array<double>"
    ) == [2.5, None]
    assert evaluate(
        spark,
        vectors.squared_distance("x", F.reverse("x")),
        [[1.0, 4.0]],
        "array<double>",
    ) == [18]
