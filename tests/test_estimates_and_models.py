"""Test sketch estimates against exact results and evaluate models on held-out data."""

import bisect
import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from geospend.models.forecast import forecast_obligations
from geospend.models.hubs import cluster_hubs
from geospend.models.industry import predict_sectors
from geospend.models.unusual_amounts import detect_amount_outliers
from geospend.operators.cleaning import clean_transactions
from geospend.plans import maps, procurement, spending
from geospend.plans.sql import SqlCatalog
from geospend.reports import estimates
from geospend.schemas import AWARD_KEY, LOCATION_SOURCES
from geospend.workspace import materialize
from tests.builders import action, actions, table, collect_sorted


@pytest.fixture(scope="module")
def typed_rows(duck) -> list[dict]:
    return duck.sql(SqlCatalog().statement("typed_rows")).to_arrow_table().to_pylist()


def test_distinct_estimates_are_exact_for_small_groups(spark, data_dir, typed_rows):
    groups = defaultdict(list)
    for row in (row for row in typed_rows if row["fiscal_year"]):
        groups[row["cd"], row["fiscal_year"]].append(row)
        groups[row["cd"], None].append(row)
    expected = {
        (
            *key,
            len(rows),
            *(
                len({row[column] for row in rows} - {None})
                for column in (AWARD_KEY, "name")
            ),
        )
        for key, rows in groups.items()
    }
    assert (
        set(collect_sorted(procurement.approx_district_distincts(spark, data_dir)))
        == expected
    )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        f"'XA-01' AS {LOCATION_SOURCES['cd']}",
        "concat(2020 + id % 2, '-01-01') AS action_date",
        f"string(id) AS {AWARD_KEY}",
        "if(id % 2 = 0, '', NULL) AS clean_name",
        "CASE WHEN id % 1000 < 10 THEN string(id % 1000 DIV 6) ELSE string(id) END AS clean_uei",
    )
    counts = collect_sorted(
        estimates.estimate_distinct_counts(df), "fiscal_year", "awards", "vendors"
    )
    exact = [(None, 300_000, 1), (2020, 150_000, 1), (2021, 150_000, 0)]
    assert counts == [
        (year, pytest.approx(awards, rel=0.05), vendors)
        for year, awards, vendors in exact
    ]
    duplicated_counts_df = estimates.estimate_distinct_counts(
        df.union(df).repartition(3)
    )
    assert (
        collect_sorted(duplicated_counts_df, "fiscal_year", "awards", "vendors")
        == counts
    )

    frequent_vendors = collect_sorted(
        estimates.find_frequent_vendors(df), "uei", "transactions"
    )
    assert frequent_vendors == [("0", pytest.approx(900, abs=150))] * 2


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir, typed_rows):
    groups = defaultdict(list)
    for row in (row for row in typed_rows if row["amount"] is not None):
        bisect.insort(
            groups[row["awarding_agency_name"], row["fiscal_year"]], row["amount"]
        )
    actual = procurement.approx_obligation_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        amounts = groups[row.agency, row.fiscal_year]
        size = row.transactions
        assert (size, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert (
                bisect.bisect_left(amounts, estimate) <= (quantile + 0.001) * size + 1
            )
            assert (
                bisect.bisect_right(amounts, estimate) >= (quantile - 0.001) * size - 1
            )


def test_quantiles_preserve_precision_of_eighteen_digit_amounts(spark):
    rows = [
        action(agency="a", amount=f"1234567890123456.{cents:02d}")
        for cents in range(1, 100)
    ]
    rows += [
        action(agency="a", amount="5"),
        action(agency="b", amount="999999999999999999.99"),
    ]
    actual = collect_sorted(
        estimates.estimate_amount_quantiles(actions(spark, *rows)), "p50", "p90", "p99"
    )
    assert [list(map(str, row)) for row in actual] == [
        [f"1234567890123456.{cents}" for cents in (49, 89, 98)],
        ["999999999999999999.99"] * 3,
    ]


def test_frequent_vendors_have_no_false_negatives(spark, data_dir, typed_rows):
    pairs = [(row["fiscal_year"], row["uei"]) for row in typed_rows]
    counts = Counter(pair for pair in pairs if all(pair))
    year_totals = Counter(year for year, _ in counts.elements())
    exact = {
        (year, uei, count, year_totals[year]) for (year, uei), count in counts.items()
    }
    actual = set(collect_sorted(procurement.approx_frequent_vendors(spark, data_dir)))
    assert {row for row in exact if row[2] >= 0.005 * row[3]} <= actual
    assert actual <= {row for row in exact if row[2] >= 0.004 * row[3]}


def test_sector_holdout_accuracy_beats_majority_class_baseline(spark, data_dir):
    rows = procurement.predict_industry_sector(spark, data_dir).collect()
    labelled = [row for row in rows if row.sector]
    baseline_accuracy = max(Counter(row.sector for row in labelled).values()) / len(
        labelled
    )
    accuracy = sum(row.sector == row.predicted_sector for row in labelled) / len(
        labelled
    )
    assert accuracy >= baseline_accuracy + 0.25
    assert all(row.predicted_sector for row in rows)


def test_sectors_are_predicted_from_descriptions_without_label_leakage(spark):
    def make_award(
        award_key: str, year: int, code: str | None, description: str | None
    ) -> dict:
        fields = {"naics_code": code, "transaction_description": description}
        return action(award=award_key, day=f"{year}-01-01", **fields)

    def predict(*rows: dict) -> list[tuple]:
        return collect_sorted(predict_sectors(actions(spark, *rows), date(2023, 1, 3)))

    ship_award = make_award("s", 2020, "033000", "ship hull")
    audit_award = make_award("a", 2020, "540000", "audit")
    mislabelled = make_award("x", 2024, "540000", "Hull, new")
    assert predict(
        ship_award, audit_award, mislabelled, make_award("y", 2020, "54", "AUDIT")
    ) == [
        ("x", "54", "03"),
        ("y", None, "54"),
    ]
    assert predict(ship_award, make_award("z", 2024, None, None)) == [("z", None, "03")]
    assert predict(mislabelled) == [("x", "54", None)]


def test_hub_clustering_converges_and_beats_single_centroid(spark, data_dir):
    rows = np.array(maps.vendor_hubs(spark, data_dir).collect())
    points = rows[:, :2]
    hubs = rows[:, 2]
    centroids = rows[:, 3:]
    assigned_sq_dists = ((points - centroids) ** 2).sum(axis=1)
    all_sq_dists = ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2)
    assert np.allclose(assigned_sq_dists, all_sq_dists.min(axis=1)) and set(
        hubs
    ) <= set(range(20))

    def compute_inertia(cluster: np.ndarray) -> float:
        return ((cluster - cluster.mean(axis=0)) ** 2).sum()

    assert (
        sum(compute_inertia(points[hubs == hub]) for hub in set(hubs))
        >= 0.99 * assigned_sq_dists.sum()
    )
    assert assigned_sq_dists.sum() <= 0.15 * compute_inertia(points)


@pytest.mark.parametrize("positions", [[], [(1, -2), (1, -2), (-3, 4e-7)]])
def test_each_distinct_point_is_a_hub_when_fewer_points_than_hubs(spark, positions):
    hubs_df = cluster_hubs(table(spark, "lat double, lon double", positions), hubs=20)
    assert collect_sorted(hubs_df, "hub_lat", "hub_lon") == sorted(set(positions))


def test_forecast_beats_prior_year_baseline_without_data_leakage(spark, data_dir):
    trend_df = materialize(spending.district_fiscal_year_trend(spark, data_dir))
    rows = forecast_obligations(trend_df, 2025).collect()

    def sum_squared_log_error(column: str) -> float:
        log_pairs = [
            [math.log1p(max(row[name], 0)) for name in (column, "actual")]
            for row in rows
        ]
        return sum((predicted - actual) ** 2 for predicted, actual in log_pairs)

    assert sum_squared_log_error("forecast") < sum_squared_log_error("previous")
    assert all(0 <= row.forecast < math.inf for row in rows)
    altered_df = trend_df.withColumn(
        "obligation", expr("if(fiscal_year < 2025, obligation, 7)")
    )
    forecasts = dict(
        collect_sorted(forecast_obligations(altered_df, 2025), "geoid", "forecast")
    )
    assert forecasts == pytest.approx({row.geoid: row.forecast for row in rows})


def test_amount_outliers_are_detected_per_vendor(spark):
    rng = random.Random(12)

    def make_inliers(uei: str, median: float, count: int) -> list[dict]:
        amounts = (median * rng.lognormvariate(0, 0.5) for _ in range(count))
        return [action(uei=uei, amount=f"{amount:.2f}") for amount in amounts]

    # Synthetic outlier that simulates a misplaced decimal point.
    outlier = action(key="slipped", uei="small", amount="-1000000")
    edge_cases = [
        action(agency=None, amount="1e15"),
        action(amount="0"),
        action(amount="TBD"),
    ]
    df = actions(
        spark,
        *make_inliers("small", 1e3, 400),
        *make_inliers("large", 1e6, 12),
        outlier,
        *edge_cases,
    )
    outliers_df = detect_amount_outliers(clean_transactions(df), min_score=3.5)
    assert collect_sorted(outliers_df, "transaction_key", "typical_amount") == [
        ("slipped", pytest.approx(1000, rel=0.2))
    ]
