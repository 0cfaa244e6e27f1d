"""General DataFrame helpers, including workarounds for known query planner limitations."""

import functools
import itertools
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    expr,
    pmod,
    struct,
    transform,
    xxhash64,
)

BROADCAST_ROWS = 500_000
_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression once per row, at this point in the plan.

    Spark inlines a column's expression into every filter on that column and pushes it below
    aggregations where it can. It does neither for the output of a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    packed_df = df.withColumn("_once", explode(array(values))).drop(*columns)
    return packed_df.selectExpr("* EXCEPT (_once)", "_once.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body's lambdas reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left``."""
    aliases = {key: f"right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def is_broadcastable(df: DataFrame, weight: str = "1") -> bool:
    """Count a narrow, materialized table and return whether it is small enough to broadcast.

    The SQL expression ``weight`` lets a row that contains an array count as multiple rows.
    """
    return (df.selectExpr(f"sum({weight})").first()[0] or 0) <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, weight: str = "1") -> DataFrame:
    """Hint a broadcast join if :func:`is_broadcastable`, and a sort-merge join otherwise.

    ``df`` should be narrow and materialized. Spark would also detect a small join side, but only
    after shuffling the large one.
    """
    return broadcast(df) if is_broadcastable(df, weight) else force_sort_merge_join(df)


def get_broadcastable_groups(df: DataFrame, column: str) -> list[list]:
    """Pack the values of a low-cardinality column into groups whose rows fit in one broadcast.

    ``df`` should be narrow and materialized. A value that exceeds the row limit gets its own group.
    """
    groups, capacity = [], -1
    for value, count in (
        df.groupBy(column).count().coalesce(1).orderBy(column).collect()
    ):
        if count > capacity:
            groups, capacity = [*groups, []], BROADCAST_ROWS
        groups[-1].append(value)
        capacity -= count
    return groups


def split_hot_keys(
    df: DataFrame, key: str, frequency: str
) -> tuple[DataFrame, DataFrame]:
    """Split a narrow, materialized table into a broadcastable set of hot keys and the rest."""
    # The hash fraction breaks frequency ties, and the logarithm limits the number of ranks.
    rank = expr(
        f"floor(32 * log2(1 + {frequency} + pmod(xxhash64({key}), 1024) / 1024))"
    )
    counts = sorted(df.groupBy(rank).count().collect(), reverse=True)
    running_totals = itertools.accumulate(count for _, count in counts)
    cutoff = next(
        (r for (r, _), total in zip(counts, running_totals) if total > BROADCAST_ROWS),
        -1,
    )
    return df.filter(rank > cutoff), df.filter(rank <= cutoff)


def force_sort_merge_join(side: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``side``, for joins where both sides grow with the data.

    Spark estimates sizes from compressed files and ignores exploded rows, so without the hint it
    would broadcast millions of rows.
    """
    return side.hint("merge")


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping keys with a potentially skewed DataFrame.

    Adaptive query execution splits a skewed partition only if both join sides come directly from
    a shuffle, and an aggregate already partitioned on the keys is not reshuffled. Coalescing to
    more partitions than exist moves no data, but discards the known output partitioning.
    """
    return aggregated_df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **totals: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to every row, like a window function, but salted to avoid skew.

    Each total is ``name=(function, expression)``, where the function is sum, min or max. Groups are
    salted by the hash of ``salt_by`` and pre-aggregated, so the window sees one row per salt.
    Null keys form a group. ``df`` is read twice, so it should be materialized.
    """
    salt = pmod(xxhash64(salt_by), get_shuffle_partitions(df.sparkSession))
    salted_df = df.withColumn("_salt", salt)
    salted_keys = [*keys, "_salt"]
    partials_df = salted_df.groupBy(*salted_keys).agg(
        *(
            expr(f"{function}({value})").alias(name)
            for name, (function, value) in totals.items()
        )
    )
    window = Window.partitionBy(*keys)
    totals_df = partials_df.withColumns(
        {
            name: expr(f"{function}({name})").over(window)
            for name, (function, _) in totals.items()
        }
    )
    return join_null_safe(
        salted_df, force_sort_merge_join(totals_df), salted_keys, "inner"
    ).drop("_salt")


def get_pivot_values(df: DataFrame, column: str) -> list[str]:
    """Return the distinct non-null values to pivot on, in code point order.

    Raises if there are more than ``spark.sql.pivotMaxValues``, as Spark's own pivot does.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = (
        df.select(column).dropna().distinct().orderBy(column).limit(limit + 1).collect()
    )
    if len(rows) > limit:
        raise ValueError(
            f"{column} has over {limit} values; raise spark.sql.pivotMaxValues"
        )
    return [value for (value,) in rows]
