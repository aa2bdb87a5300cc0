"""Data-driven cleaning of a wide table, in three stages.

1. Missing values: drop columns above the null threshold. Impute columns with fewer nulls (median or mode)
   if they are associated with the target, and drop them otherwise.
2. Outliers: in numeric columns with no remaining nulls, replace values outside the IQR fences with the median,
   and drop columns that become constant.
3. Collinearity: drop numeric columns that are strongly correlated with any earlier column.

Fitting scans the table about four times, shuffles only aggregates and produces one rule per column.
Applying the rules is a plain projection, so it also works on streaming DataFrames. The target is only cleaned if
the caller lists it among the columns; a class with under a quarter of the rows would then be replaced as outliers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import double_sql, is_finite_sql, name_sql, text_sql
from holdfast.functions.statistics import Quartiles, interpolated_quantile
from holdfast.operators.association import (
    class_sizes,
    independence_tests,
    validate_label_count,
    target_correlations,
)
from holdfast.operators.correlation import pair_correlations
from holdfast.operators.profile import FENCE_IQR_MULTIPLIER, fence_statistics
from holdfast.operators.quantiles import (
    column_order_statistics,
    quartile_ranks,
    interpolate_quartiles,
)
from holdfast.operators.reshape import create_local_df
from holdfast.schema import TARGET
from holdfast.sources.inputs import require_columns

KEPT = "kept"


@dataclass(frozen=True)
class CleaningThresholds:
    null_pct: float = 33.0
    target_corr: float = 0.05
    p_value: float = 0.05
    fence_rate: float = FENCE_IQR_MULTIPLIER
    collinearity: float = 0.8


STRICT_THRESHOLDS = CleaningThresholds(null_pct=0.33)


@dataclass(frozen=True)
class ColumnRule:
    """Fitted statistics and cleaning actions for one column.

    ``decision`` is the missing-value strategy: keep, impute_median, impute_mode, drop_sparse,
    drop_weak or untouched. ``outcome`` is kept, or the reason for dropping: sparse, weak, constant or
    collinear. IQR fences are set only for columns whose outliers are replaced.
    """

    column_name: str
    is_text: bool = False
    n_null: int = 0
    null_pct: float | None = None
    mean_before: float | None = None
    decision: str = "untouched"
    fill_number: float | None = None
    fill_text: str | None = None
    median: float | None = None
    fence_low: float | None = None
    fence_high: float | None = None
    outcome: str = KEPT
    first_match: str | None = None
    abs_r: float | None = None

    @property
    def n_filled(self) -> int:
        return self.n_null if self.decision.startswith("impute") else 0

    @property
    def _beyond_fences_sql(self) -> str:
        value_sql = f"CAST({name_sql(self.column_name)} AS DOUBLE)"
        return f"({value_sql} < {double_sql(self.fence_low)} OR {value_sql} > {double_sql(self.fence_high)})"

    @property
    def outlier_sql(self) -> str:
        return f"coalesce({is_finite_sql(self.column_name)} AND {self._beyond_fences_sql}, false)"

    @property
    def cleaned_sql(self) -> str:
        value_sql = name_sql(self.column_name)
        if self.is_text:
            return (
                value_sql
                if self.fill_text is None
                else f"coalesce({value_sql}, {text_sql(self.fill_text)})"
            )
        if self.median is not None:
            value_sql = (
                f"IF({self._beyond_fences_sql}, {double_sql(self.median)}, {value_sql})"
            )
        return f"IF({is_finite_sql(self.column_name)}, {value_sql}, {double_sql(self.fill_number)})"

    def fenced(self, quartiles: Quartiles, iqr_multiplier: float) -> ColumnRule:
        low, high = quartiles.fences(iqr_multiplier)
        return replace(self, median=quartiles.median, fence_low=low, fence_high=high)


_REPORT_SCHEMA = (
    "column_name string, is_text boolean, n_null bigint, null_pct double, mean_before double, decision string, "
    "fill_number double, fill_text string, median double, fence_low double, fence_high double, outcome string, "
    "first_match string, abs_r double, n_filled bigint"
)


@dataclass(frozen=True)
class CleaningModel:
    rules: tuple[ColumnRule, ...]

    @property
    def kept_rules(self) -> list[ColumnRule]:
        return [rule for rule in self.rules if rule.outcome == KEPT]

    @property
    def kept(self) -> list[str]:
        return [rule.column_name for rule in self.kept_rules]

    def transform(
        self, df: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Select ``passthrough_cols`` unchanged, then the cleaned retained columns, with numeric ones as doubles."""
        require_columns(df, [*passthrough_cols, *self.kept])
        cleaned_exprs = (
            f"{rule.cleaned_sql} AS {name_sql(rule.column_name)}"
            for rule in self.kept_rules
        )
        return df.selectExpr(*map(name_sql, passthrough_cols), *cleaned_exprs)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the rules as a DataFrame showing what each stage did to each column."""
        return create_local_df(
            spark,
            [(*asdict(rule).values(), rule.n_filled) for rule in self.rules],
            _REPORT_SCHEMA,
        )

    def describe(self) -> list[str]:
        """Return one summary line per cleaning action, in stage order, listing the affected columns."""

        def get_columns(outcome: str) -> list[str]:
            return [rule.column_name for rule in self.rules if rule.outcome == outcome]

        columns_by_action = {
            "dropped for too many missing values": get_columns("sparse"),
            "dropped as incomplete and unrelated to the target": get_columns("weak"),
            "filled": [rule.column_name for rule in self.rules if rule.n_filled],
            "dropped as constant": get_columns("constant"),
            "dropped as collinear": [
                f"{rule.column_name} (|r| = {rule.abs_r:.2f} with {rule.first_match})"
                for rule in self.rules
                if rule.first_match
            ],
            "kept": self.kept,
        }
        return [
            f"{action}: {', '.join(columns)}"
            for action, columns in columns_by_action.items()
            if columns
        ]

    def to_json(self) -> list[dict]:
        return [asdict(rule) for rule in self.rules]

    @classmethod
    def from_json(cls, rules: list[dict]) -> CleaningModel:
        return cls(tuple(ColumnRule(**rule) for rule in rules))


def _resolve_missing_value_rule(
    rule: ColumnRule, n_rows: int, threshold: float, is_associated: bool | None
) -> ColumnRule:
    """Choose a column's missing-value strategy. ``is_associated`` is None if its target association is undefined."""
    # Use exact arithmetic so that 99 nulls in 30,000 rows compare equal to a threshold of 0.33 percent.
    excess = 100 * rule.n_null - Fraction(str(threshold)) * n_rows
    rule = replace(rule, null_pct=100 * rule.n_null / n_rows if n_rows else None)
    if rule.n_null == 0:
        return replace(rule, decision="keep")
    if excess > 0:
        return replace(rule, decision="drop_sparse", outcome="sparse")
    if excess == 0 or is_associated is None:
        return replace(rule, decision="untouched")
    if not is_associated:
        return replace(rule, decision="drop_weak", outcome="weak")
    return replace(rule, decision="impute_mode" if rule.is_text else "impute_median")


def _fit_numeric_rules(
    df: DataFrame,
    columns: Sequence[str],
    variants: Iterable[CleaningThresholds],
    target: str,
) -> tuple[int, list[list[ColumnRule]]]:
    """Return the row count and the missing-value rules per set of thresholds, validating labels in the same scan."""
    column_stats = sorted(target_correlations(df, columns, target).collect())
    n_rows = column_stats[0].n_rows if column_stats else sum(class_sizes(df, target))
    validate_label_count(
        n_rows, column_stats[0].n_labelled if column_stats else n_rows, target
    )
    return n_rows, [
        [
            _resolve_missing_value_rule(
                ColumnRule(
                    stats.column_name,
                    n_null=n_rows - stats.n_pairs,
                    mean_before=stats.mean,
                ),
                n_rows,
                thresholds.null_pct,
                None if stats.r is None else abs(stats.r) >= thresholds.target_corr,
            )
            for stats in column_stats
        ]
        for thresholds in variants
    ]


def _fit_text_rules(
    df: DataFrame,
    columns: Sequence[str],
    n_rows: int,
    thresholds: CleaningThresholds,
    target: str,
) -> list[ColumnRule]:
    rules = []
    for name, test in independence_tests(df, columns, target).items():
        rule = ColumnRule(name, is_text=True, n_null=n_rows - test.n_values)
        rule = _resolve_missing_value_rule(
            rule, n_rows, thresholds.null_pct, test.p_value <= thresholds.p_value
        )
        rules.append(
            replace(rule, fill_text=test.mode)
            if rule.decision == "impute_mode"
            else rule
        )
    return rules


def _imputed_quartiles(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> dict[str, Quartiles]:
    """Compute each column's quartiles after median imputation, without materialising the imputed column.

    A sorted imputed column is the lower half of the observed values, the imputed medians, then the upper half. Each
    rank therefore maps to the median, the same rank among the observed values, or that rank minus the null count.
    """

    def get_required_ranks(n_values):
        imputed_ranks = quartile_ranks(F.lit(n_rows))
        return F.concat(
            quartile_ranks(n_values),
            imputed_ranks,
            F.transform(imputed_ranks, lambda rank: rank - (n_rows - n_values)),
        )

    def compute_quartiles(
        n_values: int, values_by_rank: Mapping[int, float]
    ) -> Quartiles:
        median = interpolated_quantile(0.5, n_values, values_by_rank.__getitem__)
        midpoint = math.ceil(n_values / 2)
        n_null = n_rows - n_values

        def get_value_at(rank: int) -> float:
            if rank < midpoint:
                return values_by_rank[rank]
            return median if rank < midpoint + n_null else values_by_rank[rank - n_null]

        return interpolate_quartiles(n_rows, get_value_at)

    return {
        name: compute_quartiles(*stats)
        for name, stats in column_order_statistics(df, columns, get_required_ranks)[
            0
        ].items()
    }


def _correlations(
    df: DataFrame, rules: Iterable[ColumnRule]
) -> dict[frozenset[str], float]:
    """Return |r| for each pair of cleaning expressions where defined, including self-pairs of non-constant ones."""
    expressions = list(
        dict.fromkeys(rule.cleaned_sql for rule in rules if rule.outcome == KEPT)
    )
    if not expressions:
        return {}
    pairs = pair_correlations(df, expressions).filter("varies").collect()
    return {
        frozenset((expressions[pair.a], expressions[pair.b])): abs(pair.r or 0.0)
        for pair in pairs
    }


def _pruned(
    rules: Sequence[ColumnRule],
    correlations: Mapping[frozenset[str], float],
    threshold: float,
) -> CleaningModel:
    """Drop columns that are constant after outlier replacement or collinear with an earlier one, even a collinear one."""
    pruned_rules, previous_exprs = [], {}
    for rule in rules:
        if rule.outcome == KEPT:
            expr = rule.cleaned_sql
            if rule.median is not None and frozenset([expr]) not in correlations:
                rule = replace(rule, outcome="constant")
            else:
                candidates = (
                    (name, correlations.get(frozenset((other, expr)), -1.0))
                    for name, other in previous_exprs.items()
                )
                match = next(
                    ((name, abs_r) for name, abs_r in candidates if abs_r > threshold),
                    None,
                )
                previous_exprs[rule.column_name] = expr
                if match:
                    rule = replace(
                        rule, outcome="collinear", first_match=match[0], abs_r=match[1]
                    )
        pruned_rules.append(rule)
    return CleaningModel(tuple(pruned_rules))


def fit_cleaning_variants(
    df: DataFrame,
    columns: Sequence[str],
    variants: Sequence[CleaningThresholds],
    target: str = TARGET,
) -> list[CleaningModel]:
    """Fit all three stages on numeric ``columns`` for each set of thresholds, sharing scans across variants."""
    n_rows, rule_sets = _fit_numeric_rules(df, columns, variants, target)
    null_free_decisions = ("keep", "impute_median")
    null_free_cols = {
        rule.column_name
        for rules in rule_sets
        for rule in rules
        if rule.decision in null_free_decisions
    }
    quartiles = _imputed_quartiles(
        df, [name for name in columns if name in null_free_cols], n_rows
    )

    def add_fences_and_fill_value(
        rule: ColumnRule, iqr_multiplier: float
    ) -> ColumnRule:
        if (
            rule.decision not in null_free_decisions
            or rule.column_name not in quartiles
        ):
            return rule
        rule = rule.fenced(quartiles[rule.column_name], iqr_multiplier)
        return (
            replace(rule, fill_number=rule.median)
            if rule.decision == "impute_median"
            else rule
        )

    fitted_rule_sets = [
        [add_fences_and_fill_value(rule, thresholds.fence_rate) for rule in rules]
        for rules, thresholds in zip(rule_sets, variants)
    ]
    correlations = _correlations(
        df, (rule for rules in fitted_rule_sets for rule in rules)
    )
    return [
        _pruned(rules, correlations, thresholds.collinearity)
        for rules, thresholds in zip(fitted_rule_sets, variants)
    ]


def fit_cleaning(
    df: DataFrame,
    numeric: Sequence[str],
    thresholds: CleaningThresholds = CleaningThresholds(),
    target: str = TARGET,
    text: Sequence[str] = (),
) -> CleaningModel:
    """Fit all three stages. Text columns are dropped unless listed in ``text``; those get stage 1 only and come last."""
    model = fit_cleaning_variants(df, numeric, [thresholds], target)[0]
    if not text:
        return model
    return CleaningModel(
        (*model.rules, *_fit_text_rules(df, text, df.count(), thresholds, target))
    )


def fit_missing_values(
    df: DataFrame,
    numeric: Sequence[str],
    text: Sequence[str],
    thresholds: CleaningThresholds = CleaningThresholds(),
    target: str = TARGET,
) -> CleaningModel:
    """Fit only the missing-value rules (stage 1)."""
    n_rows, [rules] = _fit_numeric_rules(df, numeric, [thresholds], target)
    imputed_cols = [
        rule.column_name for rule in rules if rule.decision == "impute_median"
    ]
    quartiles = _imputed_quartiles(df, imputed_cols, n_rows)
    rules = [
        (
            replace(rule, fill_number=quartiles[rule.column_name].median)
            if rule.column_name in quartiles
            else rule
        )
        for rule in rules
    ]
    return CleaningModel(
        (*rules, *_fit_text_rules(df, text, n_rows, thresholds, target))
    )


def fit_outliers(
    df: DataFrame,
    columns: Sequence[str],
    iqr_multiplier: float = FENCE_IQR_MULTIPLIER,
    quartiles: Mapping[str, Quartiles] | None = None,
) -> tuple[CleaningModel, DataFrame]:
    """Fit only the outlier rules (stage 2), using exact quartiles by default. Return the model and fence statistics."""
    stats_table = fence_statistics(df, columns, iqr_multiplier, quartiles).toArrow()
    stats_by_column = {stats["column_name"]: stats for stats in stats_table.to_pylist()}

    def build_rule(name: str) -> ColumnRule:
        stats = stats_by_column[name]
        rule = ColumnRule(name, n_null=stats["n_null"])
        if stats["n_null"] or stats["median"] is None:
            return rule
        remaining_values = {stats["whisker_low"], stats["whisker_high"]} - {None}
        if stats["n_below"] or stats["n_above"]:
            remaining_values.add(stats["median"])
        rule = rule.fenced(
            Quartiles(stats["q1"], stats["median"], stats["q3"]), iqr_multiplier
        )
        return replace(rule, outcome="constant") if len(remaining_values) == 1 else rule

    return CleaningModel(
        tuple(map(build_rule, columns))
    ), df.sparkSession.createDataFrame(stats_table)


def fit_collinearity(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float = CleaningThresholds.collinearity,
) -> CleaningModel:
    """Fit only the collinearity rules (stage 3)."""
    rules = [ColumnRule(name) for name in columns]
    return _pruned(rules, _correlations(df, rules), threshold)


def audit(df: DataFrame, model: CleaningModel) -> DataFrame:
    """Return a numeric model's report with the number of outliers replaced in ``df`` and each kept column's new mean."""
    metric_exprs = [
        f"struct({text_sql(rule.column_name)} AS column_name, count_if({rule.outlier_sql}) AS n_replaced, "
        f"{f'avg({rule.cleaned_sql})' if rule.outcome == KEPT else double_sql(None)} AS mean_after)"
        for rule in model.rules
    ]
    metrics_df = df.selectExpr(f"array({', '.join(metric_exprs)}) AS effects").select(
        F.inline("effects")
    )
    return metrics_df.join(F.broadcast(model.report(df.sparkSession)), "column_name")
