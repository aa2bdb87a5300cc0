"""The feature chain: robust scaling, pairwise interactions, level indicators and selection by ANOVA F-score.

Candidate features are computed only during the scan that scores them. A fitted chain computes just the
selected features, in a single projection. Chains for multiple row subsets, such as the training sets of
all folds, share the same scans, but each is fitted on its own rows only.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import (
    double_sql,
    finite_or_null_sql,
    name_sql,
    text_sql,
)
from holdfast.operators.association import anova_scores
from holdfast.operators.quantiles import subset_quartiles
from holdfast.operators.reshape import text_cells
from holdfast.operators.term_scores import compute_term_f_scores
from holdfast.schema import TARGET
from holdfast.session import cached
from holdfast.sources.inputs import require_columns

# F-scores that match to this many significant digits are tied; smaller differences come from summation order.
_F_DIGITS = 11


@dataclass(frozen=True)
class RobustScaler:
    """Subtracts the median and divides by the interquartile range (IQR), or by 1 if the IQR is 0.

    MLlib's scaler of the same name uses approximate quartiles and maps zero-IQR columns to 0.
    """

    centre: Mapping[str, float]
    scale: Mapping[str, float]

    def scaled_sql(self, name: str, fill_value: float | None = 0.0) -> str:
        """Return SQL for the scaled column.

        ``fill_value`` replaces null and non-finite values, or the whole column if it had no finite value at fit time.
        """
        if name not in self.centre:
            return double_sql(fill_value)
        scaled = f"({finite_or_null_sql(name)} - {double_sql(self.centre[name])}) / {double_sql(self.scale[name])}"
        return f"coalesce({scaled}, {double_sql(fill_value)})"

    def transform(
        self, df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Select the ``keep`` columns and the scaled ``columns``, leaving missing values as null."""
        scaled_exprs = (
            f"{self.scaled_sql(name, None)} AS {name_sql(name)}" for name in columns
        )
        return df.selectExpr(*map(name_sql, keep), *scaled_exprs)


def fit_scalers(
    df: DataFrame, columns: Sequence[str], subsets: Sequence[Column] = ()
) -> list[RobustScaler]:
    """Fit one scaler per row subset, or a single scaler on all rows if no subsets are given."""
    return [
        RobustScaler(
            centre={
                name: quartiles.median
                for name, quartiles in quartiles_by_column.items()
            },
            scale={
                name: (quartiles.q3 - quartiles.q1) or 1.0
                for name, quartiles in quartiles_by_column.items()
            },
        )
        for quartiles_by_column in subset_quartiles(df, columns, subsets)
    ]


@dataclass(frozen=True)
class Feature:
    """A scaled column, the product of two scaled columns or, if ``level`` is set, the indicator of a text value."""

    columns: Sequence[str]
    level: str | None = None
    f_score: float | None = None

    @property
    def name(self) -> str:
        return (
            "*".join(self.columns)
            if self.level is None
            else f"{self.columns[0]}={self.level}"
        )

    def sql(self, scaler: RobustScaler) -> str:
        if self.level is None:
            return " * ".join(map(scaler.scaled_sql, self.columns))
        return f"IF({name_sql(self.columns[0])} = {text_sql(self.level)}, 1D, 0D)"


@dataclass(frozen=True)
class FeatureChain:
    """A fitted scaler and the features built on it. Selected features are ordered by descending F-score."""

    scaler: RobustScaler
    features: tuple[Feature, ...]

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def values(self) -> Column:
        """Return the feature values as an array of non-null doubles."""
        features_sql = ", ".join(feature.sql(self.scaler) for feature in self.features)
        return F.expr(f"CAST(array({features_sql}) AS ARRAY<DOUBLE>)")

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the ``keep`` columns and the ``features`` array."""
        require_columns(
            df,
            dict.fromkeys(
                name for feature in self.features for name in feature.columns
            ),
        )
        return df.select(*map(name_sql, keep), self.values().alias("features"))

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> FeatureChain:
        features = (
            Feature(tuple(f["columns"]), f["level"], f["f_score"])
            for f in data["features"]
        )
        return cls(RobustScaler(**data["scaler"]), tuple(features))


def interaction_terms(columns: Sequence[str]) -> list[tuple[str, ...]]:
    """Return the single columns, then all pairs of distinct columns in lexicographic order of position."""
    return [*((name,) for name in columns), *combinations(columns, 2)]


def interactions(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and a ``features`` array of the unscaled ``interaction_terms``.

    A term is null if any of its factors is missing.
    """
    aliases = {name: f"_x{i}" for i, name in enumerate(columns)}
    values_df = df.selectExpr(
        *map(name_sql, keep),
        *(f"{finite_or_null_sql(name)} AS {aliases[name]}" for name in columns),
    )
    products_sql = ", ".join(map(" * ".join, combinations(aliases.values(), 2)))
    # The lambda disables whole-stage codegen here, which would generate a method too large for the JVM to compile.
    linear_sql = f"transform(array({', '.join(aliases.values())}), x -> x)"
    return values_df.selectExpr(
        *map(name_sql, keep), f"concat({linear_sql}, array({products_sql})) AS features"
    )


def _score_terms(
    df: DataFrame,
    columns: Sequence[str],
    scalers: Sequence[RobustScaler],
    subsets: Sequence[Column],
    target: str,
) -> list[list[Feature]]:
    """Compute the F-scores of all scaled columns and their products, per subset, in one scan.

    Terms flagged as ``doubtful`` are rescored separately with ``anova_scores``.
    """
    terms = [Feature(term) for term in interaction_terms(columns)]
    scaler_params = [
        [(s.centre.get(name, math.nan), s.scale.get(name, 1.0)) for name in columns]
        for s in scalers
    ]
    rows = (
        compute_term_f_scores(df, columns, scaler_params, subsets, target).collect()
        if columns
        else []
    )
    scored_terms = []
    for subset_no, (scaler, subset) in enumerate(zip(scalers, subsets)):
        scores = {row.term_no: row.f_score for row in rows if row.subset == subset_no}
        if to_rescore := {
            f"term_{row.term_no}": row.term_no
            for row in rows
            if row.subset == subset_no and row.doubtful
        }:
            values_df = df.filter(subset).selectExpr(
                name_sql(target),
                *(
                    f"{terms[term_no].sql(scaler)} AS {name}"
                    for name, term_no in to_rescore.items()
                ),
            )
            for row in anova_scores(values_df, list(to_rescore), target).collect():
                scores[to_rescore[row.column_name]] = row.f_score
        scored_terms.append(
            [
                replace(term, f_score=scores.get(term_no))
                for term_no, term in enumerate(terms)
            ]
        )
    return scored_terms


def _select_top_levels(
    df: DataFrame, columns: Sequence[str], k: int, n_stayed: int, n_churned: int
) -> list[Feature]:
    """Return the top ``k`` level indicators in candidate order, deriving their F-scores from per-level class counts."""
    f_score = F.lit(None).cast("double")
    if n_stayed and n_churned and n_stayed + n_churned >= 3:
        n0 = float(n_stayed)
        n1 = float(n_churned)
        a = F.col("n_stayed")
        b = F.col("n_churned")
        ss_between = (b * n0 - a * n1) ** 2 / (n0 * n1 * (n0 + n1))
        ss_within = a * (n0 - a) / n0 + b * (n1 - b) / n1
        f_score = F.when(
            a + b < n0 + n1,
            F.coalesce(
                F.try_divide(ss_between * (n0 + n1 - 2), ss_within), F.lit(math.inf)
            ),
        )
    top_levels_df = (
        df.select("column_no", "value", f_score.alias("f_score"))
        .orderBy(F.desc_nulls_last("f_score"), F.desc("column_no"), F.desc("value"))
        .limit(k)
    )
    sorted_rows = sorted(
        top_levels_df.collect(), key=lambda row: (row.column_no, row.value)
    )
    return [
        Feature((columns[row.column_no],), row.value, row.f_score)
        for row in sorted_rows
    ]


def _select_top_indicators(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    subsets: Sequence[Column],
    target: str,
) -> list[list[Feature]]:
    """Select the top ``k`` indicators among the levels present in each subset, counting all levels in one scan."""
    if not columns:
        return [[] for _ in subsets]
    flags = {f"_in_{i}": subset for i, subset in enumerate(subsets)}
    class_filters = (F.col(target) == 0, F.col(target) == 1, F.lit(True))
    count_exprs = [
        F.array(*(F.count_if(F.col(flag) & cond) for cond in class_filters)).alias(flag)
        for flag in flags
    ]
    flagged_df = df.withColumns(flags)
    class_counts = flagged_df.agg(*count_exprs).first()
    long_df = text_cells(flagged_df, columns, [target, *flags]).filter(
        "value IS NOT NULL"
    )
    with cached(long_df.groupBy("column_no", "value").agg(*count_exprs)) as counts_df:

        def select_for_subset(flag: str) -> list[Feature]:
            counts = F.col(flag)
            levels_df = counts_df.filter(counts[2] > 0).withColumns(
                {"n_stayed": counts[0], "n_churned": counts[1]}
            )
            return _select_top_levels(levels_df, columns, k, *class_counts[flag][:2])

        return [select_for_subset(flag) for flag in flags]


def select_top_features(candidates: Sequence[Feature], k: int) -> tuple[Feature, ...]:
    """Return the top ``k`` features by F-score. Undefined scores rank last, and ties go to the later candidate.

    MLlib's selector ranks by p-value, which underflows to 0 for every strong feature of a large table.
    """

    def sort_key(feature: Feature) -> float:
        return (
            -1.0
            if feature.f_score is None
            else float(f"{feature.f_score:.{_F_DIGITS}g}")
        )

    return tuple(sorted(reversed(candidates), key=sort_key, reverse=True)[:k])


def fit_feature_chains(
    df: DataFrame,
    numeric: Sequence[str],
    k: int | None,
    subsets: Sequence[Column] = (),
    text: Sequence[str] = (),
    target: str = TARGET,
) -> list[FeatureChain]:
    """Fit one chain per row subset, or a single chain on all rows if no subsets are given.

    Each chain selects the top ``k`` features among the ``text`` level indicators, the scaled ``numeric``
    columns and their products. If ``k`` is None, it contains only the scaled columns.
    """
    scalers = fit_scalers(df, numeric, subsets)
    if k is None:
        return [
            FeatureChain(scaler, tuple(Feature((name,)) for name in numeric))
            for scaler in scalers
        ]
    subsets = subsets or [F.lit(True)]
    terms = _score_terms(df, numeric, scalers, subsets, target)
    indicators = _select_top_indicators(df, text, k, subsets, target)
    return [
        FeatureChain(
            scaler, select_top_features([*subset_indicators, *subset_terms], k)
        )
        for scaler, subset_indicators, subset_terms in zip(scalers, indicators, terms)
    ]
