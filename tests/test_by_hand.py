"""Test report jobs on small tables against hand-computed expected results."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from holdfast.jobs import JOBS
from holdfast.operators.features import FeatureChain
from holdfast.sources.outputs import JsonDocument, Table
from tests.support import make_df, write_table

START = datetime(2025, 3, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


class JobHarness:
    def __init__(self, spark, path):
        self.spark = spark
        self.path = path
        self.work_dir = f"{path}/work"

    def table(self, name: str, columns: str, *rows: tuple, **defaults) -> None:
        write_table(
            self.path,
            name,
            [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows],
        )

    def wide(self, name: str, **columns) -> None:
        write_table(self.path, name, make_df(self.spark, **columns).toArrow())

    def rows(self, job_name: str, *args, **kwargs) -> list[tuple]:
        result = JOBS[job_name](self.spark, str(self.path), *args, **kwargs).collect()
        rounded = (
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in result
        )
        return sorted(
            rounded, key=lambda row: [(value is not None, value) for value in row]
        )


@pytest.fixture
def folder(spark, tmp_path) -> JobHarness:
    return JobHarness(spark, tmp_path)


def test_best_threshold_maximizes_f1(folder):
    scores = [(1, 0.9), (0, 0.8), (1, 0.4), (1, 0.4), (0, 0.1)]
    folder.table(
        "model_scores", "churn score", *scores, run_id="r", data_split="holdout"
    )
    folder.table(
        "model_scores", "churn score", (0, 0.95), run_id="r", data_split="test"
    )
    assert folder.rows("best_decision_thresholds") == [
        ("r", 0.4, 4, 0.75, 1.0, round(6 / 7, 9))
    ]


def test_decile_lift_prorates_ties_at_decile_boundaries(folder):
    scores = [(1, 0.9), (1, 0.7), (0, 0.7), *[(0, 0.1)] * 7]
    folder.table("model_scores", "churn score", *scores, run_id="r", data_split="test")
    rows = folder.rows("risk_decile_lift")
    assert rows[:3] == [
        ("r", 1, 0.9, 0.5, 5.0),
        ("r", 2, 0.7, 0.75, 3.75),
        ("r", 3, 0.7, 1.0, round(10 / 3, 9)),
    ]
    assert rows[9:] == [("r", 10, 0.1, 1.0, 1.0)]


def test_logged_metrics_are_validated_against_recomputed_metrics(folder):
    folder.table(
        "model_scores",
        "churn score",
        (1, 0.9),
        (1, 0.5),
        (0, 0.6),
        (0, 0.1),
        run_id="r",
        data_split="test",
    )
    logged = [
        ("test_accuracy", 0.9, 0),
        ("test_accuracy", 0.5005, 1),
        ("test_roc_auc", 0.8, 0),
    ]
    folder.table(
        "run_metrics",
        "metric_name metric_value step_no",
        *logged,
        run_id="r",
        logged_at=START,
    )
    assert folder.rows("logged_metric_check") == [
        ("r", "test_accuracy", 0.5, 0.5005, True),
        ("r", "test_f1", 0.5, None, None),
        ("r", "test_precision", 0.5, None, None),
        ("r", "test_recall", 0.5, None, None),
        ("r", "test_roc_auc", 0.75, 0.8, False),
    ]


def test_stage_durations_use_first_logged_time_of_each_metric(folder):
    folder.table(
        "tracked_runs",
        "run_id run_status end_time",
        ("a", 3, at(60.5)),
        ("b", 1, at(-1)),
        start_time=START,
    )
    logged = [
        ("mean_train_accuracy", 40),
        ("mean_train_accuracy", 99),
        ("std_train_f1", 41),
        ("test_accuracy", 59.25),
    ]
    folder.table(
        "run_metrics",
        "metric_name logged_at",
        *((name, at(offset)) for name, offset in logged),
        run_id="a",
    )
    assert folder.rows("run_stage_durations") == [
        ("a", 3, 60.5, 40.0, 18.25),
        ("b", 1, None, None, None),
    ]


def test_reproducibility_groups_runs_by_commit_and_parameter_set(folder):
    folder.table(
        "tracked_runs", "run_id source_commit", *zip("abcdef", "111222"), run_status=3
    )
    folder.table(
        "run_params", "run_id param_name", *zip("aabcdefc", "xxxxxxxy"), param_value="1"
    )
    results = zip("abcdef", (0.7, 0.7, 0.9, 0.6, 0.8, math.nan))
    folder.table(
        "run_metrics",
        "run_id metric_value",
        *results,
        metric_name="test_roc_auc",
        step_no=0,
        logged_at=START,
    )
    assert folder.rows("run_reproducibility") == [
        ("a", "1", 2, 0.7, 0.7, True),
        ("d", "2", 2, 0.6, 0.8, False),
    ]


def test_leaderboard_ranks_top_three_finished_runs_and_breaks_ties_by_start_time(
    folder,
):
    folder.table(
        "experiments",
        "experiment_id experiment_name lifecycle_stage",
        (1, "on", "active"),
        (2, "off", "deleted"),
    )
    runs = zip(
        "abcdef", (1, 1, 1, 1, 1, 2), (3, 3, 3, 3, 4, 3), map(at, (2, 1, 3, 4, 5, 6))
    )
    folder.table(
        "tracked_runs",
        "run_id experiment_id run_status start_time",
        *runs,
        lifecycle_stage="active",
    )
    results = [
        (run_id, "test_roc_auc", auc)
        for run_id, auc in zip("abcdef", (0.8, 0.8, 0.7, 0.6, 0.9, 0.9))
    ]
    logged = [*results, ("a", "mean_train_roc_auc", 0.95)]
    folder.table(
        "run_metrics",
        "run_id metric_name metric_value",
        *logged,
        step_no=0,
        logged_at=START,
    )
    assert folder.rows("experiment_leaderboard") == [
        (1, 1, "on", "b", 0.8, None),
        (1, 2, "on", "a", 0.8, 0.15),
        (1, 3, "on", "c", 0.7, None),
    ]


def test_update_fit_check_flags_outliers_and_unseen_categories(folder):
    folder.wide(
        "subscribers",
        customer_id=range(5),
        churn=[0] * 5,
        x=[1, 2, 3, 4, 5],
        plan="aaabb",
    )
    timestamps = [at(0), at(0), at(1), at(86_399), at(86_400), None]
    values = {
        "x": [10.5, 10.5, 10.0, -4.5, None, 99.0],
        "plan": ["A", "A", "a", None, "b", "c"],
    }
    folder.wide(
        "subscriber_updates",
        update_id=[1, 1, 2, 3, 4, 5],
        snapshot_at=timestamps,
        **values,
    )
    assert folder.rows("update_fit_check") == [
        (date(2025, 3, 1), "plan", 2, 1, 0.5),
        (date(2025, 3, 1), "x", 3, 2, round(2 / 3, 9)),
        (date(2025, 3, 2), "plan", 1, 0, 0.0),
        (date(2025, 3, 2), "x", 0, 0, None),
    ]


def test_unmatched_customer_scores_are_grouped_under_null_area(folder):
    folder.table(
        "subscribers",
        "customer_id service_area",
        (1, "North"),
        (2, "North"),
        (3, "north"),
        (4, None),
        churn=0,
    )
    scores = [
        (1, 1, 0.9),
        (1, 1, 0.4),
        (2, 0, 0.4),
        (3, 1, 0.5),
        (4, 0, 0.8),
        (9, 1, 0.7),
        (None, 0, 0.1),
    ]
    folder.table(
        "model_scores",
        "customer_id churn score",
        *scores,
        run_id="r",
        data_split="test",
    )
    assert folder.rows("area_model_quality") == [
        ("r", None, 3, round(2 / 3, 9), 0.5),
        ("r", "North", 3, round(2 / 3, 9), 0.75),
        ("r", "north", 1, 0.0, None),
    ]


def test_active_customers_are_ranked_by_latest_score(folder):
    folder.table(
        "subscribers",
        "customer_id churn service_area",
        (1, 0, "N"),
        (2, 0, "N"),
        (3, 1, "N"),
        (4, 0, None),
    )
    scores = [
        (1, "test", 0.9, 1),
        (1, "holdout", 0.3, 2),
        (2, "test", 0.3, 1),
        (2, "train", 1.0, 9),
        (3, "test", 1.0, 1),
    ]
    rows = [
        (*fields, at(offset))
        for *fields, offset in [*scores, (4, "test", 0.2, 1), (4, "test", 0.6, 1)]
    ]
    folder.table(
        "model_scores", "customer_id data_split score scored_at", *rows, run_id="r"
    )
    assert folder.rows("top_churn_risk") == [
        (None, 1, 4, 0.6),
        ("N", 1, 1, 0.3),
        ("N", 2, 2, 0.3),
    ]


def test_runs_are_compared_with_incumbent_on_shared_customers(folder):
    folder.table("subscribers", "customer_id churn", *enumerate([1, 1, 0, 0, 0]))
    runs = {
        "used": [0.9, 0.8, 0.2, 0.1, 0.5],
        "alike": [4, 3, 2, 1],
        "mixed": [4, 2, 3, 1],
        "back": [1, 2, 3, 4],
        "one": [1],
    }
    scores = [
        (run, customer, float(score))
        for run, values in runs.items()
        for customer, score in enumerate(values)
    ]
    folder.table(
        "model_scores",
        "run_id customer_id score",
        *scores,
        data_split="test",
        scored_at=START,
    )
    assert folder.rows("compare_with_incumbent") == [
        ("alike", "used", 4, 1.0, 1.0, 0.0, "undecided"),
        ("back", "used", 4, 0.0, 1.0, 0.0, "worse"),
        (
            "mixed",
            "used",
            4,
            0.75,
            1.0,
            round(math.sqrt(0.125 / 2 + 0.125 / 2), 9),
            "undecided",
        ),
        ("one", "used", 1, None, None, None, "undecided"),
    ]
    assert folder.rows("compare_with_incumbent", "back")[-1] == (
        "used",
        "back",
        4,
        1.0,
        0.0,
        0.0,
        "better",
    )
    with pytest.raises(ValueError, match="'absent' has no"):
        folder.rows("compare_with_incumbent", "absent")


@pytest.fixture
def ten_customers(folder) -> JobHarness:
    folder.wide(
        "subscribers",
        customer_id=range(10),
        churn=[0, 1] * 5,
        spiked=[*range(10, 19), 200],
        doubled=[*range(20, 38, 2), 29],
        gapped=[1, 3] * 4 + [None, None],
        unrelated=[1, 1, 3, 3] * 2 + [None, None],
        sparse=[1, 2] + [None] * 8,
        rare=[0] * 9 + [1],
    )
    return folder


def test_cleaning_audit_reports_outcome_of_each_stage(ten_customers):
    assert ten_customers.rows("cleaning_audit") == [
        ("doubled", "collinear", 0, 0, "spiked", 28.1, None),
        ("gapped", "kept", 2, 0, None, 2.0, 2.0),
        ("rare", "constant", 0, 1, None, 0.1, None),
        ("sparse", "sparse", 0, 0, None, 1.5, None),
        ("spiked", "kept", 0, 1, None, 32.6, 14.05),
        ("unrelated", "weak", 0, 0, None, 2.0, None),
    ]


def test_limit_sweep_skips_imputation_at_exact_null_threshold(ten_customers):
    assert ten_customers.rows("cleaning_limit_sweep", (5.0, 20.0, 33.0), (0.8,)) == [
        (5.0, 0.8, 1, "spiked", 0),
        (20.0, 0.8, 3, "spiked,gapped,unrelated", 4),
        (33.0, 0.8, 2, "spiked,gapped", 0),
    ]


def test_feature_job_outputs_can_be_reloaded(spark, ten_customers):
    work_dir = ten_customers.work_dir
    ten_customers.rows("collinear_columns", work_dir, 0.99)
    assert Table(spark, f"{work_dir}/reduced").read().columns[2:] == [
        "spiked",
        "doubled",
        "gapped",
        "unrelated",
    ]
    ten_customers.rows("interaction_features", work_dir)
    assert JsonDocument(spark, f"{work_dir}/feature_names").read()[5:8] == [
        "rare",
        "spiked*doubled",
        "spiked*gapped",
    ]

    matrix = ten_customers.rows("selected_feature_matrix", work_dir=work_dir, k=1)
    chain = FeatureChain.from_json(JsonDocument(spark, f"{work_dir}/chain").read())
    assert chain.names == ["gapped"] and [row[-1] for row in matrix] == [
        -0.5,
        0.5,
    ] * 4 + [0.0, 0.0]
    assert chain.transform(make_df(spark, gapped=[6])).first().features == [2.0]


def test_stream_writes_typed_accepted_rows_and_raw_rejected_lines(spark, folder):
    # The malformed lines and fields are synthetic test data.
    lines = ["Customer_ID;churn", "7;1;2,5;#REF!" + ";" * 34, "8;yes" + ";" * 36]
    folder.table("export_lines", "line_id line_text", *enumerate(lines), file_name="a")
    assert folder.rows("stream_export_intake", folder.work_dir) == [("a", 1, 1, 1, 1)]
    [accepted] = Table(spark, f"{folder.work_dir}/accepted").read().collect()
    assert accepted == (7, 1, 1, 2.5, *[None] * 35)
    assert Table(spark, f"{folder.work_dir}/rejected_lines").read().collect() == [
        (2, "a", lines[2], "bad_churn")
    ]


def test_column_chart_returns_bins_box_stats_and_axis_limits_for_any_column_name(
    folder,
):
    folder.wide(
        "subscribers",
        churn=[0, 1, 1] * 3,
        fold_no=[*range(8), 40],
        value=[True, False, None] * 3,
    )
    rows = JOBS["column_chart"](
        folder.spark, str(folder.path), folder.work_dir, "fold_no"
    ).collect()
    assert {(row.label, row.chart, row.description) for row in rows} == {
        ("Fold_no", "histogram", " ")
    }
    marks = {(row.mark, row.level_number): row.amount for row in rows}
    assert [marks.pop(("bin", bin_index)) for bin_index in range(20)] == [2] * 4 + [
        0
    ] * 15 + [1]
    box_stats = {
        "q1": 2,
        "median": 4,
        "q3": 6,
        "whisker_low": 0,
        "whisker_high": 7,
        "axis_low": -4,
        "axis_high": 12,
    }
    assert marks == {(mark, None): amount for mark, amount in box_stats.items()} | {
        ("outlier", 40): 1
    }
    assert [
        row[5:] for row in folder.rows("column_chart", folder.work_dir, "value")
    ] == [
        ("false", None, 1, 3.0),
        ("true", None, 0, 3.0),
    ]
    with pytest.raises(ValueError, match="no column 'absent'"):
        folder.rows("column_chart", folder.work_dir, "absent")


@pytest.mark.parametrize("as_tree", [False, True])
def test_run_store_export_import_round_trip(spark, folder, as_tree):
    run_name = 'a "b"\n\x85: c'
    folder.table(
        "experiments",
        "experiment_id experiment_name lifecycle_stage",
        (1, "no", "active"),
    )
    defaults = {
        "experiment_id": 2,
        "run_status": 3,
        "lifecycle_stage": "active",
        "start_time": at(0.0019),
    }
    folder.table(
        "tracked_runs",
        "run_id run_name",
        ("_r", run_name),
        ("bad id", None),
        **defaults,
    )
    folder.table(
        "run_params",
        "run_id param_name param_value",
        *[("_r", "a/b", "")] * 2,
        ("_r", "..", "x"),
        ("?", "a", "x"),
    )
    entries = [
        (at(1), math.nan),
        (at(1.0005), math.nan),
        (at(1), 1e-7),
        (at(0), 0.1 + 0.2),
    ]
    folder.table(
        "run_metrics",
        "logged_at metric_value",
        *entries,
        run_id="_r",
        metric_name="m",
        step_no=0,
    )
    folder.rows("export_run_store", folder.work_dir, as_tree)
    files = {
        path: fields
        for path, *fields in folder.rows("export_run_store", folder.work_dir, as_tree)
    }
    assert list(files) == [
        "1/meta.yaml",
        "2/_r/meta.yaml",
        "2/_r/metrics/m",
        "2/_r/params/a/b",
    ]
    assert files["1/meta.yaml"] == [
        'creation_time: null\nexperiment_id: 1\nlifecycle_stage: active\nname: "no"\n',
        None,
        None,
    ]
    expected_lines = "1740787200000 0.30000000000000004 0\n1740787201000 1.0e-7 0\n1740787201000 nan 0\n"
    assert files["2/_r/metrics/m"][:2] == [expected_lines, 3] and math.isnan(
        files["2/_r/metrics/m"][2]
    )
    rejected_df = (
        Table(spark, f"{folder.work_dir}/unexported_rows")
        .read()
        .select("run_id", "reason")
    )
    assert sorted(rejected_df.collect()) == [
        ("?", "unwritten_run"),
        ("_r", "bad_name"),
        ("bad id", "bad_run_id"),
    ]

    target = JobHarness(spark, folder.path / "other")
    for table_name in ("tracked_runs", "run_params", "run_metrics"):
        target.table(table_name, "")
    assert target.rows("import_run_params", store_dir=folder.work_dir) == [
        ("_r", "a/b", "", "inserted")
    ]
    assert len(target.rows("import_run_metrics", store_dir=folder.work_dir)) == 3
    target.rows("merge_store_runs", target.work_dir, folder.work_dir)
    [run] = Table(spark, f"{target.work_dir}/tracked_runs").read().toArrow().to_pylist()
    assert (run["run_name"], run["user_name"], run["start_time"]) == (
        run_name,
        None,
        at(0.001),
    )
