"""Generators for a small edge-case dataset. All data, including the corrupted lines, is synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

from holdfast.schema import ATTRIBUTES, METRICS, NUMERIC_ATTRIBUTES
from tests.support import write_table

MIDNIGHT = datetime(2025, 3, 1, tzinfo=UTC)
HEADER = ";".join(["Customer_ID", "churn", *ATTRIBUTES])

# The last two values sort differently by code point than by UTF-16 code unit.
AREAS = [
    "North",
    "north",
    " North",
    "",
    "Z\u00fcrich",
    "Zu\u0308rich",
    None,
    "\uffee",
    "\U0001f600",
]
NOTES = [
    'said "no"; twice',
    "it's \\ a\nbreak",
    "x" * 20_000,
    "",
    " ",
    "NA ",
    "${path}",
    None,
]
RUNS = ["a", "b", "B", "c", "d", "e"]


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def make_customer(rng: random.Random, i: int) -> dict:
    churn = int(rng.random() < 0.4)
    base = rng.gauss(0, 1)
    noise = rng.gauss(0, 1)

    def null_every_nth(n: int, value: object) -> object:
        return None if i % n == 0 else value

    return {
        "customer_id": {0: -(2**62), 1: 2**62 + 1, 2: 2**62 + 2}.get(i, 7 * i - 700),
        "churn": churn,
        "minutes_mean": {5: inf, 6: -inf, 7: nan}.get(i, 100 + 10 * base + 4 * churn),
        "calls_mean": base + 0.4 * churn + 0.55 * noise,
        "peak_calls_mean": base + 0.4 * churn + 1.4 * noise,
        "revenue_mean": None if i % 100 < 33 else rng.expovariate(1) ** 4,
        "recurring_charge": 0.1 + 2.7 * churn,
        "overage_minutes": rng.choice([0.0, -0.0] * 6 + [12.5]),
        "minutes_change": nan,
        "roam_minutes": 3.5 if i == 9 else None,
        "data_gb": 1e6 + rng.randrange(64) / 16,
        "dropped_calls": null_every_nth(10, 0.1),
        "care_calls": rng.randrange(3) + churn,
        "tenure_months": rng.randrange(200),
        "activation_epoch": 1_700_000_000 + rng.randrange(10**7),
        "actvsubs": {3: 2**31 - 1, 4: -(2**31)}.get(i, rng.randrange(5)),
        "uniqsubs": rng.randrange(6),
        "handsets_owned": i % 50,
        "handset_price": null_every_nth(
            4, 9e12 if i % 41 == 1 and churn else 20 + 5 * churn + 9 * rng.random()
        ),
        "handset_age_days": i % 51 - 5,
        "late_payments": null_every_nth(9, rng.randrange(9) + 2 * churn),
        "balance_due": None if churn else rng.random(),
        "income_band": null_every_nth(300, rng.randrange(4) + churn),
        "survey_score": None,
        "cars_owned": i % 5,
        "paperless_flag": null_every_nth(2, 1),
        "cycle_days": 30,
        "fax_minutes": rng.gauss(0, 1e-9),
        "service_area": "North" if i % 3 == 0 else rng.choice(AREAS),
        "plan_code": f"plan {i}",
        "credit_class": null_every_nth(
            8, rng.choice(["it's", "\\", "%s"][churn : churn + 2])
        ),
        "handset_class": null_every_nth(7, "only"),
        "refurbished": null_every_nth(11, "YN"[rng.random() < 0.4 + 0.2 * churn]),
        "has_children": None,
        "marital_code": "same",
        "dwelling_size": None if churn else rng.choice("ABC"),
        "mail_consent": None if i % 100 < 33 else "YN"[churn],
        "care_note": rng.choice(NOTES),
    }


def updates(rng: random.Random) -> list[dict]:
    rows = [
        make_customer(rng, rng.randrange(400))
        | {
            "update_id": i,
            "snapshot_at": rng.choice(
                [None, at(-1e-6), at(0), at(86_399), at(200_000)]
            ),
        }
        | rng.choice(
            [
                {},
                {"customer_id": 7},
                {"customer_id": None},
                {"service_area": "new", "survey_score": 3},
            ]
        )
        | rng.choice(
            [
                {},
                {"churn": None},
                {"churn": None, "tenure_months": None, "marital_code": None},
            ]
        )
        | rng.choice([{}, {}, {"data_gb": inf, "handset_age_days": 10**6}])
        for i in range(150)
    ]
    return rows + rows[:20] + [rows[3]] * 80


def format_export_line(row: dict, **overrides: str) -> str:
    """Format a customer as an export line. ``overrides`` replace individual fields with raw text."""

    def format_field(name: str) -> str:
        if row.get(name) is None:
            return ""
        if name in NUMERIC_ATTRIBUTES:
            return f"{row[name]:f}".replace(".", ",").removesuffix(",000000")
        text = str(row[name]).replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"' if '"' in text or ";" in text else text
        )

    return ";".join(
        overrides.get(name, format_field(name))
        for name in ("customer_id", "churn", *ATTRIBUTES)
    )


def export_lines(rng: random.Random) -> list[dict]:
    def make_line(**overrides: str) -> str:
        return format_export_line(
            make_customer(rng, rng.randrange(100, 400)), **overrides
        )

    lines = [
        HEADER,
        HEADER + "\r",
        HEADER.lower(),
        "Customer_ID;",
        "",
        "\r",
        "\r\r",
        " ",
        ";" * 37,
        ";" * 38,
        "1;0",
    ]
    lines += [make_line() + rng.choice(["", "", "\r", "\r\r"]) for _ in range(200)]
    lines += [
        make_line(customer_id=text)
        for text in ("007", "7", '"7"', "9" * 18, "9" * 19, "-1", " 1", "\u0663", "NA")
    ]
    lines += [make_line(churn=text) for text in ("2", "", "01", '"1"', "1 ")]
    numbers = (
        "1.234,50",
        "#REF!",
        "1e3",
        "1,",
        ",5",
        "-0",
        "+1",
        '"2,5"',
        '"NA"',
        '""',
        "na",
        "5\r",
    )
    numbers += ("\u0663", "9" * 400)
    lines += [make_line(balance_due=text) for text in numbers]
    notes = (
        '"open',
        'in"side',
        '"a"b',
        '""""',
        '"""',
        '";"',
        '"a""b;c"',
        '"' * 60_002,
        '"x"\r\r',
        "a\u2028b",
    )
    lines += [make_line(care_note=text) for text in notes]
    return [
        {"line_id": 3 * i, "file_name": f"part {i % 3}.csv", "line_text": text}
        for i, text in enumerate(lines)
    ]


def variable_notes() -> list[dict]:
    entries = [
        ("churn", "first"),
        ("churn", "second"),
        ("data_gb", "replaced by nothing"),
        ("data_gb", None),
        ("Care_calls", "other case"),
        ("tenure_months ", "padded"),
        ("uniqsubs", ""),
        (None, "nameless"),
    ]
    return [
        {"line_no": i, "variable_name": name, "meaning": meaning}
        for i, (name, meaning) in enumerate(entries)
    ]


def model_scores(rng: random.Random) -> list[dict]:
    rows = [
        {
            "run_id": rng.choice(["a"] * 3 + RUNS),
            "customer_id": rng.choice(
                [None, 7, 7 * rng.randrange(320) - 700, 7 * rng.randrange(320) - 700]
            ),
            "data_split": rng.choice(["train", "holdout", "test", "Test"]),
            "fold_no": rng.choice([None, 0, 1, 7]),
            "churn": rng.choice([None, 0, 0, 1, 1]),
            "score": rng.choice(
                [
                    None,
                    nan,
                    inf,
                    0.5,
                    0.0,
                    -0.0,
                    -3.0,
                    1e300,
                    0.5 + 1e-15,
                    *[rng.random()] * 6,
                ]
            ),
            "scored_at": rng.choice([at(-1e-6), at(0), at(50_000)]),
        }
        for _ in range(900)
    ]
    return rows + rows[:30]


def experiments() -> list[dict]:
    stages = ["active", "active", "deleted", "Active"]
    return [
        {"experiment_id": i, "experiment_name": f"e{i}", "lifecycle_stage": stages[i]}
        for i in range(4)
    ]


def run_ids() -> list[str]:
    return RUNS + [f"run{i}" for i in range(60)]


def tracked_runs(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "experiment_id": rng.choice([0, 0, 0, 1, 2, 3, 99]),
            "run_status": 1 if run_id in RUNS[:4] else rng.choice([3, 3, 3, 4]),
            "lifecycle_stage": rng.choice(["active"] * 4 + ["deleted"]),
            "start_time": at(rng.choice([0, 5])),
            "end_time": rng.choice([None, at(2), at(9.000001)]),
            "source_commit": rng.choice([None, "", "abc", "abc"]),
        }
        for run_id in run_ids()
    ]


def run_params(rng: random.Random) -> list[dict]:
    param_sets = [
        [],
        [("max_depth", "10"), ("criterion", "gini")],
        [("criterion", "gini"), ("max_depth", "10"), ("max_depth", "10")],
        [("max_depth", " 10"), ("criterion", "gini")],
        [("x", "y:z")],
        [("x:y", "z")],
    ]
    return [
        {"run_id": run_id, "param_name": name, "param_value": value}
        for run_id in [*run_ids(), "unknown"]
        for name, value in (param_sets[1] if run_id == "a" else rng.choice(param_sets))
    ]


def run_metrics(rng: random.Random) -> list[dict]:
    metric_names = ["test_roc_auc"] * 3 + [
        "mean_train_roc_auc",
        "mean_train_accuracy",
        "std_train_f1",
    ]
    metric_names += ["test_accuracy", "Test_f1"]
    rows = [
        {
            "run_id": rng.choice([*run_ids(), "unknown"]),
            "logged_at": at(rng.choice([1, 1, 7.25])),
            "metric_name": rng.choice(metric_names),
            "metric_value": rng.choice([nan, inf, -inf, 0.6, 0.6, 0.6, 0.7, 0.7]),
            "step_no": rng.choice([0, 0, 1]),
        }
        for _ in range(600)
    ]
    duplicate_row = {
        "run_id": "a",
        "logged_at": at(0),
        "metric_name": "holdout_f1",
        "metric_value": nan,
        "step_no": 0,
    }
    return [*rows, duplicate_row, duplicate_row]


def run_files() -> list[dict]:
    epoch_ms = int(MIDNIGHT.timestamp() * 1000)
    files = {
        "1/a/metrics/holdout_f1": f"{epoch_ms} nan 0\r\n{epoch_ms} -4.5e-05 1\n{epoch_ms} -0.000045 1\n\n{epoch_ms} 1E+2 2\r\n{epoch_ms} 0.5",
        "1/a/metrics/deep/name": f"{epoch_ms} 1 0\n{epoch_ms}  1 0\n{epoch_ms} NaN 0\n{epoch_ms}0 1 0\n{epoch_ms} .5 0\n0 1e999 0\n1 1 1\r",
        "1/a/metrics/": "1 1 1",
        "/a/metrics/x": "1 1 1",
        "1/a/tags/metrics/x": "1 1 1",
        "1/b/metrics/empty": "",
        "1/a/params/criterion": "gini",
        "1/a/params/max_depth": "10",
        "2/a/params/max_depth": "10\n",
        "x/new/params/deep/name": "",
        "1/a/meta.yaml": f"status: 1\nstatus: 3\nstart_time: 5\nend_time: {epoch_ms}\n",
        "1/b/meta.yaml": "status: 4\r\nstart_time: 5\r\nend_time: null\r\n",
        "2/b/meta.yaml": "status: 3\nstart_time: 5\nstart_time: soon\n",
        "1/B/meta.yaml": "status: 1\nstart_time: 5\nend_time: 9",
        "1/c/meta.yaml": "status: 3 \nstart_time: 5\n",
        "1/d/meta.yaml": "status: 5\nstart_time: 5\n",
        "10/new/meta.yaml": "status: 3\nstart_time: 1\n",
        "9/new/meta.yaml": "status: 4\n start_time: 3\nstart_time: 2\nold_status: 5",
        "x/other/meta.yaml": "status: 3\nstart_time: 5\n",
        "1/meta.yaml": "status: 3\nstart_time: 5\n",
        "1/cut/meta.yaml": "status: 3\nstart_time: 5\r",
    }
    return [{"file_path": path, "file_text": text} for path, text in files.items()]


def search_trials(rng: random.Random) -> list[dict]:
    entries = [
        ("classifier__C", "1"),
        ("C", "1"),
        ("classifier__classifier__C", "1.0"),
        (None, "1"),
        ("x", None),
        None,
    ]
    return [
        {
            "trial_id": i,
            "search_id": 9 if i == 0 else rng.choice([1, 1, 2]),
            "family": rng.choice(["KNN", "knn"]),
            "candidate_no": 76 if i == 0 else rng.choice([0, 1, 2, 3, 4, 75, 76]),
            "fold_no": rng.choice([0, 0, 1, 1, 2]),
            "params": rng.sample(entries, rng.randrange(4)),
            **{
                f"val_{metric}": rng.choice(
                    [None, nan, inf, *[0.1, 0.2, 0.3, 0.4, 0.7] * 3]
                )
                for metric in METRICS
            },
        }
        for i in range(200)
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write every table to ``data_dir``, split into three files each, and return the directory path."""
    rng = random.Random(5)
    tables = {
        "subscribers": [make_customer(rng, i) for i in range(300)],
        "subscriber_updates": updates(rng),
        "export_lines": export_lines(rng),
        "variable_notes": variable_notes(),
        "model_scores": model_scores(rng),
        "experiments": experiments(),
        "tracked_runs": tracked_runs(rng),
        "run_params": run_params(rng),
        "run_metrics": run_metrics(rng),
        "run_files": run_files(),
        "search_trials": search_trials(rng),
    }
    for name, rows in tables.items():
        for part in range(3):
            write_table(data_dir, name, rows[part::3])
    return str(data_dir)
