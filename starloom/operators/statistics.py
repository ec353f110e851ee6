"""Column profiling, exact quartiles, correlations and outlier clipping."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    expr,
    get,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    percentile,
    posexplode,
    sequence,
    signum,
    size,
    struct,
    when,
)

from starloom.operators.joins import all_not_null, union_all, with_empty_groups

# Wide enough to hold the squared sums of a trillion five-digit values without rounding.
_WIDE_INTEGER_TYPE = "decimal(38,0)"


def compute_column_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts, plus min/max or max length, for each integer, decimal or string column.

    Columns of the same type family are unpivoted and aggregated together, so each is read once and
    each task shuffles only its distinct values.
    """
    numeric_aggs = {
        "min_value": F.min("value").cast("decimal(21,2)"),
        "max_value": F.max("value").cast("decimal(21,2)"),
    }
    string_aggs = {"max_length": F.max(length("value"))}
    type_groups = [
        (("int", "bigint"), "bigint", numeric_aggs),
        (("decimal",), "decimal(18,2)", numeric_aggs),
        (("string",), "string", string_aggs),
    ]
    return union_all(
        _profile_columns(tables, *type_group) for type_group in type_groups
    )


def estimate_column_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile columns in one scan without shuffling values. Only ``distinct_count`` is approximate (about 2% error)."""

    def build_profile_expr(column: str, sql_type: str) -> str:
        numeric_expr, length_expr = (
            ("NULL", f"length({column})")
            if sql_type == "string"
            else (column, "int(NULL)")
        )
        return f"""struct(
            '{column}' AS column_name, count(1) AS row_count, count(1) - count({column}) AS null_count,
            hll_sketch_estimate(hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})))) AS distinct_count,
            CAST(min({numeric_expr}) AS decimal(21,2)) AS min_value, CAST(max({numeric_expr}) AS decimal(21,2)) AS max_value,
            max({length_expr}) AS max_length)"""

    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"inline(array({', '.join(starmap(build_profile_expr, df.dtypes))}))",
        )
        for name, df in tables.items()
    )


def _profile_columns(
    tables: Mapping[str, DataFrame],
    type_prefixes: tuple[str, ...],
    common_type: str,
    extra_aggs: Mapping[str, Column],
) -> DataFrame:
    """Profile the columns whose type matches ``type_prefixes``. Unpivoted columns are identified by ``index``."""
    table_names = []
    column_names = []
    unpivoted_dfs = []
    for name, df in tables.items():
        columns = [
            column
            for column, sql_type in df.dtypes
            if sql_type.startswith(type_prefixes)
        ]
        exploded_df = df.select(
            posexplode(array(*columns).cast(f"array<{common_type}>")).alias(
                "position", "value"
            )
        )
        unpivoted_df = exploded_df.selectExpr(
            f"position + {len(column_names)} AS index", "value", "1 AS count"
        )
        unpivoted_dfs.append(unpivoted_df if columns else unpivoted_df.limit(0))
        table_names += [name] * len(columns)
        column_names += columns
    value_counts_df = (
        union_all(unpivoted_dfs)
        .groupBy("index", "value")
        .agg(F.sum("count").alias("count"))
    )
    profiles_df = (
        with_empty_groups(value_counts_df, "count", index=range(len(column_names)))
        .groupBy("index")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("value"), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
    )
    return profiles_df.select(
        get(lit(table_names), "index").alias("table_name"),
        get(lit(column_names), "index").alias("column_name"),
        *profiles_df.columns[1:],
    )


def compute_histogram(
    df: DataFrame, group_columns: Sequence[str], column: str
) -> DataFrame:
    """Return the ``count`` of each non-null ``value`` of a ``decimal(5,2)`` column per group.

    The type has fewer than 200,000 possible values, which bounds the size of each group downstream
    regardless of the input row count.
    """
    if dict(df.dtypes)[column] != "decimal(5,2)":
        raise TypeError(
            f"{column} is not a decimal(5,2), so its histogram could grow with the rows"
        )
    return (
        df.filter(isnotnull(column))
        .groupBy(*group_columns, col(column).alias("value"))
        .count()
    )


def compute_quartile_rollup(
    df: DataFrame, group_columns: Sequence[str], column: str
) -> DataFrame:
    """Compute exact, interpolated quartiles from a column's histogram at every rollup ``level``."""
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    rollup_df = (
        with_empty_groups(compute_histogram(df, group_columns, column), "count")
        .rollup(*group_columns)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("count").alias("reports"),
            percentile("value", list(quartiles.values()), col("count")).alias("found"),
        )
    )
    quartile_columns = (
        get("found", index).alias(name) for index, name in enumerate(quartiles)
    )
    return rollup_df.filter(
        f"reports > 0 OR level = {2 ** len(group_columns) - 1}"
    ).select("level", *group_columns, "reports", *quartile_columns)


def clip_outliers(
    df: DataFrame,
    group_columns: Sequence[str],
    column: str,
    deviations: int,
    max_passes: int,
) -> DataFrame:
    """Sigma-clip each group: iteratively drop values more than ``deviations`` standard deviations from the mean.

    Returns the initial count (``reports``), the remaining count (``kept``), the number of ``passes`` that
    removed values, and the ``clipped_mean``, ``lowest`` and ``highest`` of the remaining values.
    The table is read once; the passes run over each group's histogram bins.
    """

    def apply_clipping_pass(state: Column, pass_number: Column) -> Column:
        def drop_outlier_bins(sums: Column) -> Column:
            retained_bins = F.filter(
                state.bars,
                lambda hist_bin: _is_within_deviations(hist_bin.x, sums, deviations),
            )
            passes = when(
                size(retained_bins) < size(state.bars), pass_number
            ).otherwise(state.passes)
            return struct(retained_bins.alias("bars"), passes.alias("passes"))

        return when(
            state.passes == pass_number - 1,
            _aggregate_histogram(state.bars, drop_outlier_bins),
        ).otherwise(state)

    bin_struct = struct(
        "value",
        (col("value") * 100).cast(_WIDE_INTEGER_TYPE).alias("x"),
        col("count").cast(_WIDE_INTEGER_TYPE).alias("n"),
    )
    initial_state = struct(
        collect_list(bin_struct).alias("bars"), lit(0).alias("passes")
    )
    grouped_df = (
        compute_histogram(df, group_columns, column)
        .groupBy(*group_columns)
        .agg(F.sum("count").alias("reports"), initial_state.alias("state"))
    )
    clipped_df = grouped_df.withColumn(
        "state",
        aggregate(sequence(lit(1), lit(max_passes)), "state", apply_clipping_pass),
    )
    return clipped_df.withColumn(
        "sums", _aggregate_histogram(col("state.bars"))
    ).selectExpr(
        *group_columns,
        "reports",
        "bigint(sums.n) AS kept",
        "state.passes",
        "double(sums.x) / double(sums.n * 100) AS clipped_mean",
        "array_min(state.bars.value) AS lowest",
        "array_max(state.bars.value) AS highest",
    )


def _aggregate_histogram(
    bins: Column, finish: Callable[[Column], Column] | None = None
) -> Column:
    """Reduce a histogram to its count ``n``, sum ``x`` and sum of squares ``xx``, then apply ``finish`` if given."""

    def build_sums_struct(n: Column, x: Column, xx: Column) -> Column:
        return struct(n.alias("n"), x.alias("x"), xx.alias("xx"))

    def add_bin(acc: Column, hist_bin: Column) -> Column:
        return build_sums_struct(
            acc.n + hist_bin.n,
            acc.x + hist_bin.n * hist_bin.x,
            acc.xx + hist_bin.n * hist_bin.x * hist_bin.x,
        )

    zero = lit(0).cast(_WIDE_INTEGER_TYPE)
    return aggregate(bins, build_sums_struct(zero, zero, zero), add_bin, finish)


def _is_within_deviations(x: Column, sums: Column, deviations: int) -> Column:
    """Check ``|x - mean| <= deviations * stddev``, multiplied by n and squared to use only integer arithmetic."""
    scaled_distance = sums.n * x - sums.x
    return (
        scaled_distance * scaled_distance
        <= (sums.n * sums.xx - sums.x * sums.x) * deviations**2
    )


def compute_pairwise_correlations(
    df: DataFrame, x_columns: Sequence[str], y_columns: Sequence[str]
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each ``x_column`` with each ``y_column`` over their non-null ``pairs``.

    The correlation is null for fewer than two pairs or a constant column. Rows are first grouped by
    null pattern. Within a pattern, all column pairs use the same rows, so their sums can be reused.
    """
    columns = [*x_columns, *y_columns]
    values_df = df.selectExpr(*(f"double({column})" for column in columns))
    # Shift by a sample row to avoid precision loss in the sums of squares when the spread is small relative to the values.
    offsets = values_df.filter(all_not_null(columns)).first() or [0.0] * len(columns)
    shifted_df = values_df.selectExpr(
        *(
            f"{column} - {offset}D AS {column}"
            for column, offset in zip(columns, offsets)
        )
    )
    pattern_sums_df = (
        shifted_df.groupBy(*map(isnull, columns))
        .agg(
            array(*(_pair_sums(x, y) for x in x_columns for y in y_columns)).alias(
                "sums"
            )
        )
        .select(inline("sums"))
        .filter("xy IS NOT NULL")
    )
    # Detect constant columns with min/max, because the computed variance of equal values may not be exactly zero.
    both_vary = (F.min("x_min") < F.max("x_max")) & (F.min("y_min") < F.max("y_max"))
    coefficient = expr(
        "nanvl(try_divide(n * xy - x * y, sqrt((n * xx - x * x) * (n * yy - y * y))), NULL)"
    )
    clamped = when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)
    return (
        with_empty_groups(pattern_sums_df, "n", x_column=x_columns, y_column=y_columns)
        .groupBy("x_column", "y_column")
        .agg(
            both_vary.alias("both_vary"),
            *(F.sum(name).alias(name) for name in ("n", "x", "y", "xx", "yy", "xy")),
        )
        .withColumn("correlation", when(col("both_vary"), clamped))
        .select("x_column", "y_column", col("n").alias("pairs"), "correlation")
    )


def _pair_sums(x: str, y: str) -> Column:
    return expr(f"""struct(
        '{x}' AS x_column, sum({x}) AS x, sum({x} * {x}) AS xx, min({x}) AS x_min, max({x}) AS x_max,
        '{y}' AS y_column, sum({y}) AS y, sum({y} * {y}) AS yy, min({y}) AS y_min, max({y}) AS y_max,
        count(1) AS n, sum({x} * {y}) AS xy)""")
