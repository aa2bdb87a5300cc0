"""Exact quantiles without sorting or shuffling the values.

Spark's ``percentile`` collects all distinct values of a group in one task. This module refines histograms
instead. The first scan counts values in logarithmic buckets and finds the bucket containing each target rank.
Later scans split only those buckets, until each holds a single distinct value. Every scan aggregates before
the shuffle, so only histograms are shuffled. Two scans are enough for millions of rows, and each additional
scan handles a table thousands of times larger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.statistics import Quartiles, interpolated_quantile
from holdfast.operators.joins import lookup_join
from holdfast.operators.reshape import unpivot_numeric
from holdfast.operators.running_totals import exclusive_running_sum
from holdfast.session import checkpoint_df

QUARTILES = (0.25, 0.5, 0.75)
FANOUT = 16_384

# Monotonic in the value, with at most 400,000 buckets; the logarithm of a double is between -750 and 750.
_COARSE_BUCKET = (
    "CASE WHEN value = 0 THEN 0 "
    "ELSE CAST(signum(value) AS INT) * CAST((ln(abs(CAST(value AS DOUBLE))) + 750) * 128 AS INT) END"
)

RankSelector = Callable[[Column], Column]


def _with_coarse_bucket(long_df: DataFrame) -> DataFrame:
    return long_df.filter("value IS NOT NULL").withColumn(
        "coarse", F.expr(_COARSE_BUCKET)
    )


def _min_max_aggregates() -> list[Column]:
    return [F.min("value").alias("low"), F.max("value").alias("high")]


def _coarse_histogram(
    long_df: DataFrame, keys: Sequence[str], ranks: RankSelector, subsets: Sequence[str]
) -> DataFrame:
    counts = F.expr(
        f"array({', '.join(f'count_if({condition})' for condition in subsets)})"
    )
    return (
        _with_coarse_bucket(long_df)
        .groupBy(*keys, "coarse")
        .agg(counts.alias("counts"), *_min_max_aggregates())
        .select(
            *keys, "coarse", "low", "high", F.posexplode("counts").alias("subset", "n")
        )
        .withColumn("total", F.sum("n").over(Window.partitionBy(*keys, "subset")))
        .withColumns(
            {
                "ranks": F.array_distinct(ranks(F.col("total"))),
                "before": F.lit(0).cast("bigint"),
            }
        )
    )


def _fine_histogram(
    bucketed_df: DataFrame, keys: Sequence[str], subsets: Sequence[str]
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {i} THEN {condition}" for i, condition in enumerate(subsets)
    )
    # A bucket with few rows cannot produce a large histogram, so split it as finely as double precision allows.
    fine_bucket = F.expr(
        f"floor((value - low) / (high - low) * IF(n > {FANOUT}, {FANOUT}D, 1e18))"
    )
    return (
        bucketed_df.filter(
            f"value >= low AND value <= high AND CASE subset {when_clauses} END"
        )
        .groupBy(*keys, "subset", "coarse", "total", "ranks", "before", fine_bucket)
        .agg(F.count("*").alias("n"), *_min_max_aggregates())
    )


def _find_rank_buckets(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the buckets containing target ranks, with their ``ranks`` and the count of lower values as ``before``."""
    sibling_window = Window.partitionBy(*keys, "subset", "before").orderBy("low")
    return (
        histogram_df.withColumn(
            "before", F.col("before") + exclusive_running_sum("n", sibling_window)
        )
        .withColumn(
            "ranks", F.expr("filter(ranks, r -> r >= before AND r < before + n)")
        )
        .filter("size(ranks) > 0")
        .select(
            *keys, "subset", "coarse", "total", "ranks", "before", "n", "low", "high"
        )
    )


def order_statistics(
    long_df: DataFrame,
    keys: Sequence[str],
    ranks: RankSelector,
    subsets: Sequence[str] = ("true",),
    few_groups: bool = True,
    cells_of: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Find each group's non-null ``value`` (a finite double or a bigint) at the requested zero-based ranks.

    ``ranks`` maps a group's size to an array of ranks; out-of-range ranks are ignored.
    ``subsets`` are SQL predicates on ``long_df``; each subset is ranked separately within the same scans.
    Set ``few_groups`` when the number of groups does not grow with the data, e.g. one group per table column.
    The search state is then broadcast; otherwise it is checkpointed and its size determines the join strategy.
    ``cells_of`` optionally provides a cheaper scan of only the groups listed in a DataFrame of ``keys``.
    Returns ``keys``, ``subset``, ``total`` (the group size), ``rank`` and ``value``.
    """
    spark = long_df.sparkSession
    join_keys = [*keys, "coarse"]
    histogram_df = _coarse_histogram(long_df, keys, ranks, subsets)
    resolved_dfs = []
    while True:
        buckets_df = _find_rank_buckets(histogram_df, keys)
        buckets_df = (
            spark.createDataFrame(buckets_df.toArrow())
            if few_groups
            else checkpoint_df(buckets_df)
        )
        resolved_dfs.append(buckets_df.filter("low = high"))
        if (unresolved_df := buckets_df.filter("low < high")).isEmpty():
            break
        rescan_df = _with_coarse_bucket(
            cells_of(unresolved_df.select(*keys)) if cells_of else long_df
        )
        joined_df = (
            rescan_df.join(F.broadcast(unresolved_df), join_keys)
            if few_groups
            else lookup_join(rescan_df, unresolved_df, join_keys)
        )
        histogram_df = _fine_histogram(joined_df, keys, subsets)
    result_df = reduce(DataFrame.union, resolved_dfs)
    return result_df.select(
        *keys,
        "subset",
        "total",
        F.explode("ranks").alias("rank"),
        F.col("low").alias("value"),
    )


def quartile_ranks(n: Column) -> Column:
    """Return the floor and ceiling ranks of each quartile's position among ``n`` values."""
    return F.array(
        *(round_fn((n - 1) * p) for p in QUARTILES for round_fn in (F.floor, F.ceil))
    )


def interpolate_quartiles(n: int, value_at: Callable[[int], float]) -> Quartiles:
    return Quartiles(*(interpolated_quantile(p, n, value_at) for p in QUARTILES))


def column_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    ranks: RankSelector,
    subsets: Sequence[Column] = (),
) -> list[dict[str, tuple[int, dict[int, float]]]]:
    """Return each non-empty column's count and values by rank, for each row subset (all rows by default)."""
    flags = {f"_in_{i}": subset for i, subset in enumerate(subsets)}
    flagged_df = df.withColumns(flags)
    results = [{} for _ in flags or [None]]
    if not columns:
        return results

    def unpivot_unresolved(unresolved_df: DataFrame) -> DataFrame:
        """Unpivot only unresolved columns, so later scans skip low-cardinality columns resolved by the first."""
        column_indices = sorted({row.column_no for row in unresolved_df.collect()})
        rescan_df = unpivot_numeric(
            flagged_df, [columns[i] for i in column_indices], list(flags)
        )
        return rescan_df.withColumn(
            "column_no", F.lit(column_indices)[F.col("column_no")]
        )

    long_df = unpivot_numeric(flagged_df, columns, list(flags))
    for row in order_statistics(
        long_df,
        ["column_no"],
        ranks,
        list(flags) or ["true"],
        cells_of=unpivot_unresolved,
    ).collect():
        results[row.subset].setdefault(columns[row.column_no], (row.total, {}))[1][
            row.rank
        ] = row.value
    return results


def subset_quartiles(
    df: DataFrame, columns: Sequence[str], subsets: Sequence[Column]
) -> list[dict[str, Quartiles]]:
    """Compute exact quartiles of each column's finite values per row subset, omitting columns that have none."""
    return [
        {
            name: interpolate_quartiles(n, values.__getitem__)
            for name, (n, values) in column_stats.items()
        }
        for column_stats in column_order_statistics(
            df, columns, quartile_ranks, subsets
        )
    ]


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    """Compute exact quartiles of each column's finite values, omitting columns that have none."""
    return subset_quartiles(df, columns, ())[0]


def grouped_quartiles(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``q1``, ``median`` and ``q3`` of ``value`` for any number of groups, omitting all-null groups."""

    def build_quantile_expr(p: float) -> Column:
        position = (F.col("total") - 1) * p
        low, high = (
            F.max(F.when(F.col("rank") == round_fn(position), F.col("value")))
            for round_fn in (F.floor, F.ceil)
        )
        return low + (high - low) * (position % 1)

    ranked_df = order_statistics(long_df, keys, quartile_ranks, few_groups=False)
    named_quartiles = zip(("q1", "median", "q3"), QUARTILES)
    return (
        ranked_df.groupBy(*keys, "total")
        .agg(*(build_quantile_expr(p).alias(name) for name, p in named_quartiles))
        .drop("total")
    )
