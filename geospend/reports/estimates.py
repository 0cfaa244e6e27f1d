"""Approximate aggregates using mergeable sketches, which bound shuffle size per group and task."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit, map_from_arrays, percentile_approx

from geospend.frames import broadcast_if_small, join_null_safe
from geospend.operators.cleaning import with_amount, with_calendar
from geospend.schemas import AMOUNT_TYPE, AWARD_KEY, LOCATION_SOURCES, TOTAL_TYPE
from geospend.workspace import materialize

# A theta sketch of 2^13 entries is exact up to that many values and has a 1.1% error beyond.
# Unlike a HyperLogLog estimate, it does not depend on the order in which rows are merged.
_THETA_BITS = 13
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Doubles retain cent precision below this dollar amount.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13


def estimate_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Estimate distinct award and vendor counts per reported district and fiscal year.

    Rows with a null ``fiscal_year`` merge a district's yearly sketches to cover all years.
    """
    source_cols = {"awards": AWARD_KEY, "vendors": "clean_name"}
    valid_df = with_calendar(transactions).filter("fiscal_year IS NOT NULL")
    # Hash values first because the sketch ignores empty strings.
    yearly = valid_df.groupBy(
        F.col(LOCATION_SOURCES["cd"]).alias("cd"), "fiscal_year"
    ).agg(
        expr("count(*) AS transactions"),
        *(
            expr(
                f"theta_sketch_agg(nvl2({col}, xxhash64({col}), NULL), {_THETA_BITS}) AS {name}"
            )
            for name, col in source_cols.items()
        ),
    )
    return yearly.groupingSets(
        [["cd", "fiscal_year"], ["cd"]], "cd", "fiscal_year"
    ).agg(
        expr("sum(transactions) AS transactions"),
        *(
            expr(
                f"theta_sketch_estimate(theta_union_agg({name}, {_THETA_BITS})) AS {name}"
            )
            for name in source_cols
        ),
    )


def estimate_amount_quantiles(
    transactions: DataFrame, rank_error: float = 2e-4
) -> DataFrame:
    """Return the min, max and approximate p50, p90 and p99 amounts per agency and fiscal year.

    Each estimate is an actual amount from its group. The sketch stores doubles, so when an
    estimate is too large for cent precision, a second sketch ranks the amounts that round to it
    by their offsets from it.
    """
    group_cols = ["agency", "fiscal_year"]
    accuracy = math.ceil(1 / rank_error)
    typed = with_calendar(with_amount(transactions))
    amounts = typed.selectExpr(
        "awarding_agency_name AS agency", "fiscal_year", "amount"
    )
    estimates = percentile_approx(
        expr("double(amount)"), list(_QUANTILES.values()), accuracy
    )
    stats = amounts.groupBy(*group_cols).agg(
        expr("count(amount) AS transactions"),
        expr("min(amount) AS min_amount"),
        expr("max(amount) AS max_amount"),
        map_from_arrays(lit(list(_QUANTILES.values())), estimates).alias("estimates"),
    )
    approx_df = materialize(
        stats.selectExpr("*", "explode(estimates) AS (share, estimate)")
    )

    base = f"CAST(estimate AS {TOTAL_TYPE})"
    imprecise_df = broadcast_if_small(
        approx_df.filter(F.abs("estimate") >= _MAX_EXACT_DOUBLE_AMOUNT)
    )
    offset = expr(f"if(double(amount) = estimate, double(amount - {base}), NULL)")
    percentiles = expr(
        f"array({', '.join(f'{i / accuracy}D' for i in range(accuracy + 1))})"
    )
    rank = "ceil(share * max(transactions)) - count_if(double(amount) < estimate) - 0.5"
    relative_rank = f"({rank}) / count_if(double(amount) = estimate)"
    index = f"int({accuracy} * greatest(least({relative_rank}, 1), 0))"
    offsets = (
        join_null_safe(amounts, imprecise_df, group_cols, "inner")
        .groupBy(*group_cols, "share")
        .agg(
            get(percentile_approx(offset, percentiles, accuracy), expr(index)).alias(
                "cents"
            )
        )
    )

    refined_amount = (
        f"CAST({base} + CAST(coalesce(cents, 0) AS {AMOUNT_TYPE}) AS {AMOUNT_TYPE})"
    )
    quantile_exprs = (
        expr(f"max({refined_amount}) FILTER (WHERE share = {quantile}D) AS {name}")
        for name, quantile in _QUANTILES.items()
    )
    return (
        join_null_safe(approx_df, offsets, [*group_cols, "share"], "left")
        .groupBy(*group_cols, "transactions", "min_amount")
        .agg(*quantile_exprs, F.max("max_amount").alias("max_amount"))
    )


def find_frequent_vendors(
    transactions: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find vendors with at least ``min_share`` of a fiscal year's transactions.

    There are no false negatives. Counts are off by less than ``error`` times the year's
    transaction count, and vendors with a share below ``min_share - error`` are never reported.
    """
    # The sketch's count error is at most 3.5 / max_tracked of the total row count.
    max_tracked = math.ceil(8 / error)
    share_threshold = min_share - error / 2
    top_k = math.ceil(1 / (min_share - error))
    valid_df = with_calendar(transactions).filter(
        "fiscal_year IS NOT NULL AND clean_uei != ''"
    )
    yearly = valid_df.groupBy("fiscal_year").agg(
        expr(f"approx_top_k(clean_uei, {top_k}, {max(max_tracked, top_k)}) AS leaders"),
        expr("count(*) AS year_transactions"),
    )
    candidates = yearly.selectExpr(
        "fiscal_year", "inline(leaders) AS (uei, transactions)", "year_transactions"
    )
    return candidates.filter(
        F.col("transactions") >= F.col("year_transactions") * share_threshold
    )
