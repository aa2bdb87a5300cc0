"""Test that chart aggregations scan a table once per column type present (numeric or text)."""

from __future__ import annotations

import math

import pytest

from holdfast.operators.charts import bar_counts, select_chart_types
from holdfast.operators.reshape import create_local_df
from holdfast.plans.dashboard import write_dashboard
from holdfast.schema import TABLE_SCHEMAS
from holdfast.sources.outputs import Table

SCHEMA = "customer_id bigint, churn int, lines double, plan string"
ROWS = [
    (1, 0, 1.0, "a"),
    (1, 0, 1.0, "a"),
    (None, 1, 2.0, ""),
    (3, None, 2.0, None),
    (4, 1, math.nan, "a"),
]
NUMBER_BARS = {
    ("lines", None, 1.0, 0, 2),
    ("lines", None, 2.0, 1, 1),
    ("lines", None, 2.0, None, 1),
}
TEXT_BARS = {
    ("plan", "a", None, 0, 2),
    ("plan", "", None, 1, 1),
    ("plan", "a", None, 1, 1),
}


@pytest.fixture
def rows_read(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def customers(spark, rows_read):
    """Return ``ROWS`` as a DataFrame that increments ``rows_read`` for each row scanned."""

    def count_row(row):
        rows_read.add(1)
        return row

    return spark.createDataFrame(
        spark.sparkContext.parallelize(ROWS, 2).map(count_row), SCHEMA
    )


@pytest.mark.parametrize(
    ("columns", "scans"), [(["lines"], 1), (["plan"], 1), (["lines", "plan"], 2)]
)
def test_select_chart_types_scans_once_per_column_type(
    customers, rows_read, columns, scans
):
    chart_types_df = select_chart_types(customers.select(columns)).select(
        "column_name", "n_distinct", "chart"
    )
    assert chart_types_df.collect() == [(name, 2, "grouped_bars") for name in columns]
    assert rows_read.value == scans * len(ROWS)


@pytest.mark.parametrize(
    ("numeric", "text", "expected", "scans"),
    [
        ([], [], set(), 0),
        (["lines"], [], NUMBER_BARS, 1),
        ([], ["plan"], TEXT_BARS, 1),
        (["lines"], ["plan"], NUMBER_BARS | TEXT_BARS, 2),
    ],
)
def test_bar_counts_scans_once_per_column_type(
    customers, rows_read, numeric, text, expected, scans
):
    bars_df = bar_counts(customers, numeric, text)
    assert [dtype for _, dtype in bars_df.dtypes] == [
        "string",
        "string",
        "double",
        "int",
        "bigint",
    ]
    assert set(bars_df.collect()) == expected
    assert rows_read.value == scans * len(ROWS)


def build_and_read_dashboard(spark, output_dir, rows):
    """Build a dashboard from a cleaned CSV table and return its column summaries, class shares and level counts."""
    cleaned_df = create_local_df(
        spark, rows, "customer_id bigint, churn int, lines double, revenue double"
    )
    cleaned_df = Table(spark, f"{output_dir}/cleaned", "csv").replace(cleaned_df).read()
    write_dashboard(
        cleaned_df,
        create_local_df(spark, [], TABLE_SCHEMAS["variable_notes"]),
        str(output_dir),
    )
    table_names = ("columns", "class_shares", "level_counts")
    return [
        set(Table(spark, f"{output_dir}/{name}").read().collect())
        for name in table_names
    ]


def test_dashboard_ignores_nulls_and_counts_duplicate_rows(spark, tmp_path):
    rows = [
        *((i, i % 2, 1.0, float(i)) for i in (1, 1, 2, 3, 4, 5)),
        (None, 0, 2.0, 100.0),
        (7, 0, None, None),
    ]
    columns, class_shares, level_counts = build_and_read_dashboard(
        spark, tmp_path, rows
    )
    assert columns == {
        ("churn", "Churn", 2, "pie", None, None, None, None, None, " "),
        ("lines", "Lines", 2, "grouped_bars", None, None, None, None, None, " "),
        ("revenue", "Revenue", 6, "box", 1.5, 3.0, 4.5, 1.0, 5.0, " "),
    }
    assert class_shares == {(0, 4, 0.5), (1, 4, 0.5)}
    assert level_counts == {
        ("lines", None, 1.0, 0, 2),
        ("lines", None, 1.0, 1, 4),
        ("lines", None, 2.0, 0, 1),
    }


def test_dashboard_lists_columns_for_empty_table(spark, tmp_path):
    columns, class_shares, level_counts = build_and_read_dashboard(spark, tmp_path, [])
    assert {(row.column_name, row.n_distinct) for row in columns} == {
        ("churn", 0),
        ("lines", 0),
        ("revenue", 0),
    }
    assert class_shares == level_counts == set()
