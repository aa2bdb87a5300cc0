from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from holdfast.plans.dashboard import column_profile
from holdfast.sources.delimited import read_delimited
from holdfast.sources.file_trees import read_file_tree
from holdfast.sources.inputs import read_customer_file
from holdfast.sources.outputs import PublishedTable, Table
from holdfast.streaming.sinks import make_sum_merger
from holdfast.streaming.tables import MergeOnReadTable
from tests.support import make_df, write_files


def test_read_file_tree_includes_empty_and_hidden_files(spark, tmp_path):
    files = {
        "1/run/params/a b+c%": "10\r\n",
        "1/run/params/empty": "",
        "1/run/metrics/x/y": "1 2 3\n4 5 6",
    }
    hidden = (
        "1/run/params/_seed",
        "1/run/params/.hid",
        "1/run/metrics/val/_auc",
        "1/_r2/meta.yaml",
        "1/a.gz",
        "top",
    )
    files |= dict.fromkeys(hidden, "7")
    assert (
        dict(
            read_file_tree(spark, write_files(tmp_path / "run store", files)).collect()
        )
        == files
    )


def test_read_delimited_infers_schema_from_all_rows(spark, tmp_path):
    # The #REF! spreadsheet error is synthetic test data.
    text = 'id;gappy;price;spoiled;note\n1;5;1,5;2,5;"a;""b"""\n2;NA;-3,25e2;#REF!;7\n3;6;4;3;x\n'
    path = write_files(tmp_path, {"customers.csv": text})
    strict_df, tolerant_df = (
        read_delimited(spark, path, tolerant=tolerant) for tolerant in (False, True)
    )
    assert [dtype for _, dtype in strict_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "string",
    ]
    assert tolerant_df.collect() == [
        (1, 5.0, 1.5, 2.5, 'a;"b"'),
        (2, None, -325.0, None, "7"),
        (3, 6.0, 4.0, 3.0, "x"),
    ]


def test_read_customer_file_handles_missing_id_column_and_multiline_fields(
    spark, tmp_path
):
    text = (
        'plan,Churn,spend,note\nNA,1,.5,"two\nlines"\nbasic,0,1e3,""\n,0.0,,"a,""b"""\n'
    )
    customers = read_customer_file(spark, write_files(tmp_path, {"own.csv": text}))
    assert customers.drop("customer_id").collect() == [
        ("NA", 1, 0.5, "two\nlines"),
        ("basic", 0, 1000.0, None),
        (None, 0, None, 'a,"b"'),
    ]
    assert customers.select("customer_id").distinct().count() == 3


def test_dashboard_supports_custom_customer_schema_and_data_dictionary(spark, tmp_path):
    rows = "".join(f"{i % 13},5;{i % 2};{i % 3};{i}\n" for i in range(40))
    notes = "Variable;Meaning\nrev.Mean;old\nrev.Mean;Monthly revenue\n"
    files = {
        "subscribers.csv": "rev.Mean;churn;lines;Customer_ID\n" + rows,
        "variable_notes.csv": notes,
    }
    data_dir = write_files(tmp_path, files)
    work_dir = f"{tmp_path}/work"
    [box] = column_profile(spark, data_dir, work_dir, "rev.Mean").collect()
    assert (box.label, box.chart, box.median, box.description) == (
        "Rev.mean",
        "box",
        6.5,
        "Monthly revenue",
    )
    bars = column_profile(spark, data_dir, work_dir, "lines").collect()
    assert (
        len(bars) == 6
        and sum(bar.n_customers for bar in bars) == 40
        and bars[0].description == " "
    )
    assert [
        pie_slice.share
        for pie_slice in column_profile(spark, data_dir, work_dir).collect()
    ] == [0.5, 0.5]
    with pytest.raises(ValueError, match="no column 'Customer_ID'"):
        column_profile(spark, data_dir, work_dir, "Customer_ID")


@pytest.mark.parametrize(
    ("kind", "file_format"),
    [(Table, "parquet"), (Table, "csv"), (PublishedTable, "csv")],
)
def test_table_round_trips_values_and_is_unchanged_by_failed_write(
    spark, tmp_path, kind, file_format
):
    texts = [
        ' a,"b"\n c ',
        "",
        None,
        "\\",
        '""',
        '"',
        " ",
        "a\r\nb\r",
        "#",
        "\0",
        "\ufeff\U0001f600",
        "x" * 50_000,
    ]
    df = make_df(spark, id=range(12), x=[0.1 + 0.2, 1e-300, None, -5.0] * 3, text=texts)
    table = (
        kind(spark, f"{tmp_path}/table", file_format)
        .replace(spark.range(3))
        .replace(df)
    )
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('disk full'), id) AS id")
        )
    assert sorted(kind(spark, f"{tmp_path}/table").read().collect()) == df.collect()


def test_published_table_retains_old_versions_and_does_not_overwrite_unmanaged_dirs(
    spark, tmp_path
):
    table = (
        PublishedTable(spark, f"{tmp_path}/table")
        .replace(spark.range(2), "old")
        .replace(spark.range(3), "new")
    )
    assert (
        table.read("old").count(),
        spark.read.parquet(f"{tmp_path}/table").count(),
    ) == (2, 3)
    with pytest.raises(FileExistsError):
        PublishedTable(
            spark, write_files(tmp_path / "mine", {"notes.txt": "keep"})
        ).replace(spark.range(1))
    assert (tmp_path / "mine/notes.txt").read_text() == "keep"


def test_tagged_upsert_is_idempotent_across_compaction(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), make_sum_merger("key"), max_parts=2)
    for tag in ("one", "two", "one", "three", "two", "four"):
        table.upsert(make_df(spark, key="ab", n=[1, 10]), tag)
    assert (
        sorted(table.read().collect()) == [("a", 4), ("b", 40)]
        and len(table.folders()) == 2
    )
