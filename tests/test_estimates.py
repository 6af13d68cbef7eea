"""Tests for sketches and models using exact counts, held-out years and synthetic data."""

import random
import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from spendlens.models.categories import fill_categories
from spendlens.models.forecast import forecast_series
from spendlens.models.outliers import find_outlier_lines
from spendlens.models.peers import assign_peer_groups
from spendlens.models.vendors import find_connected_components, resolve_vendors
from spendlens.operators.anomalies import yearly_totals
from spendlens.operators.estimates import (
    estimate_facet_cardinalities,
    find_frequent_vendors,
)
from spendlens.plans import estimates
from spendlens.schema import FIELDS
from spendlens.sources.inputs import read_input_ledger, read_input
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    make_ledger_line,
    read_rows,
    collect_tuples,
)


def read_ledger_lines(folder: str) -> pd.DataFrame:
    lines = pd.read_parquet(f"{folder}/ledger_lines.parquet")
    return lines.assign(year=pd.to_datetime(lines.paid_on).dt.year)


def test_facet_cardinalities_are_within_error_bounds(spark, folder):
    lines = read_ledger_lines(folder).dropna(subset=["buyer", "year"])
    groups = pd.concat([lines, lines.assign(year=0)]).groupby(["buyer", "year"])
    result = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_facet_sizes(spark, folder))
    }
    assert len(result) == groups.ngroups
    for key, group in groups:
        invoice_count = len(group[["vendor", "invoice_no"]].dropna().drop_duplicates())
        row_count, *distinct_counts = result[key]
        assert row_count == len(group)
        assert distinct_counts == pytest.approx(
            [group.vendor.nunique(), invoice_count], rel=0.05
        )


def test_amount_quantiles_are_within_rank_error(spark, folder):
    lines = (
        read_ledger_lines(folder)
        .dropna(subset=["year", "amount"])
        .fillna({"category": "(empty)"})
    )
    groups = {
        key: group.to_numpy()
        for key, group in lines.groupby(["category", "year"]).amount
    }

    def is_within_rank_error(
        values: np.ndarray, estimate: float, quantile: float
    ) -> bool:
        lower_rank = (values < estimate).mean()
        upper_rank = (values <= estimate).mean()
        return lower_rank <= quantile + 0.005 and upper_rank >= quantile - 0.005

    stats = collect_tuples(estimates.approx_category_median_mad(spark, folder))
    for category, year, count, median, p90, p99, mad in stats:
        amounts = groups.pop((category, year))
        assert count == len(amounts) and is_within_rank_error(
            abs(amounts - median), mad, 0.5
        )
        assert all(
            is_within_rank_error(amounts, *pair)
            for pair in [(median, 0.5), (p90, 0.9), (p99, 0.99)]
        )
    assert not groups


def assert_heavy_hitters(result, exact_counts: Counter) -> None:
    heavy_hitters = {
        (year, vendor): rest for year, vendor, *rest in collect_tuples(result)
    }
    totals = Counter()
    for (year, _), count in exact_counts.items():
        totals[year] += count
    assert heavy_hitters.keys() <= exact_counts.keys()
    for (year, vendor), count in exact_counts.items():
        if (year, vendor) in heavy_hitters:
            estimate, year_lines = heavy_hitters[year, vendor]
            assert year_lines == totals[year]
            assert abs(estimate - count) <= 0.001 * year_lines <= count
        else:
            assert count < 0.002 * totals[year]


def test_finds_all_frequent_vendors(spark, folder):
    lines = read_ledger_lines(folder).dropna(subset=["year", "vendor"])
    counts = Counter(zip(lines.year, lines.vendor))
    assert_heavy_hitters(estimates.approx_frequent_vendors(spark, folder), counts)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    lines = spark.range(400_000).selectExpr(
        "DATE '2024-01-01' AS paid_on",
        "'Harbour' AS buyer",
        "if(id < 200000, 'rare ' || id, 'common ' || int(sqrt(id - 200000))) AS vendor",
        "string(id % 2) AS invoice_no",
    )
    counts = Counter(
        (2024, vendor) for (vendor,) in collect_tuples(lines.select("vendor"))
    )
    assert_heavy_hitters(find_frequent_vendors(lines), counts)
    assert estimate_facet_cardinalities(lines).first().vendor_count == pytest.approx(
        len(counts), rel=0.05
    )


def test_category_accuracy_meets_vendor_mode_baseline(spark, folder):
    lines = read_ledger_lines(folder)
    training = lines[lines.category.notna() & (lines.year != 2025)]
    predictions, accuracy = fill_categories(read_input_ledger(spark, folder), 2025)
    result = predictions.toArrow().to_pandas()
    assert len(result) == len(lines) - len(training)
    assert result.predicted_category.isin(training.category).all()
    assert result.confidence.between(0, 1).all()
    by_features = result.groupby(["buyer", "vendor", "amount"], dropna=False)
    assert (
        by_features.predicted_category.nunique().max()
        == by_features.confidence.nunique().max()
        == 1
    )

    held_out = result.dropna(subset="category")
    assert accuracy == pytest.approx(
        (held_out.category == held_out.predicted_category).mean()
    )
    if folder == data_dir("sf0.01"):
        mode_by_vendor = training.groupby("vendor").category.agg(
            lambda categories: categories.mode()[0]
        )
        baseline = held_out.vendor.map(mode_by_vendor).fillna(
            training.category.mode()[0]
        )
        assert accuracy >= (held_out.category == baseline).mean()


def test_category_prediction_backs_off_to_broader_contexts(spark):
    training = [make_ledger_line(None, 10)] * 3 + [
        make_ledger_line("2024-01-01", 10, buyer="School", category="Sport")
    ]
    unseen_fields = {"buyer": None, "vendor": "New", "category": None}
    test_lines = [
        make_ledger_line("2025-01-01", 1e6, buyer="School"),
        make_ledger_line("2020-01-01", None, **unseen_fields),
    ]
    predictions, accuracy = fill_categories(
        make_df(spark, "ledger_lines", training + test_lines), 2025
    )
    assert_same_rows(
        predictions.select("vendor", "predicted_category", "confidence"),
        [("Ropes", "Sport", 0.5), ("New", "Gear", 0.6)],
    )
    assert accuracy == 0
    untrained, _ = fill_categories(make_df(spark, "ledger_lines", test_lines), 2025)
    assert (
        collect_tuples(untrained.select("predicted_category", "confidence"))
        == [(None, None)] * 2
    )


def test_forecasts_beat_naive_baseline_on_held_out_year(spark):
    result = (
        estimates.series_forecast(spark, data_dir("sf0.01"))
        .toArrow()
        .to_pandas()
        .dropna()
    )
    actual = result.actual_real

    def smape(predicted: pd.Series) -> float:
        return (
            (abs(predicted - actual) / (abs(predicted) + abs(actual))).fillna(0).mean()
        )

    assert len(result) >= 500
    assert smape(result.forecast) <= 0.97 * smape(result.last_total)
    assert 0.7 <= actual.between(result.lower_bound, result.upper_bound).mean() <= 0.9


def test_forecasts_are_finite_and_do_not_leak_future_data(spark, folder):
    yearly = yearly_totals(read_input_ledger(spark, folder))
    forecasts = collect_tuples(forecast_series(yearly, 2024).drop("actual_real"))
    assert sorted(forecasts) == sorted(
        collect_tuples(
            forecast_series(yearly.where("year < 2024"), 2024).drop("actual_real")
        )
    )
    assert all(
        -np.inf < lower <= forecast <= upper < np.inf
        for *_, forecast, lower, upper in forecasts
    )

    history = read_ledger_lines(folder).query("year < 2024").dropna(subset="amount")
    totals = history.groupby(["buyer", "vendor", "category", "year"]).amount.sum()
    eligible_series = (
        totals.groupby(level=[0, 1, 2]).agg(["size", "last"]).query("size >= 4")
    )
    expected = [(*key, *rest) for key, *rest in eligible_series.itertuples()]
    assert_same_rows([row[:5] for row in forecasts], expected)


@pytest.mark.parametrize("starts_with_empty_groups", [False, True])
def test_peer_groups_form_compact_clusters(
    spark, folder, monkeypatch, starts_with_empty_groups
):
    def make_duplicate_centroids(points, count: int) -> list[str]:
        return [row.profile for row in points.orderBy("profile").take(2)] * (count // 2)

    if starts_with_empty_groups:
        monkeypatch.setattr(
            "spendlens.models.peers._starting_profiles", make_duplicate_centroids
        )
    lines = read_ledger_lines(folder).fillna({"category": "(empty)"})
    counts = pd.crosstab(lines.buyer, lines.category).loc[
        lambda table: table.sum(axis=1) >= 50
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = estimates.buyer_peer_groups(spark, folder).toArrow().to_pandas()
    result = result.set_index("buyer").sort_index()
    assert result.line_count.to_dict() == counts.sum(axis=1).to_dict()
    assert list(result.group_no.unique()) == [1, 2, 3, 4, 5, 6]

    centroids = profiles.groupby(result.group_no).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), result.group_no - 1]
    assert result.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-12)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.95 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_peer_group_count_is_capped_by_distinct_profiles(spark):
    category_counts = {
        "a": (50, 0),
        "b": (10, 40),
        "c": (20, 80),
        "d": (99, 0),
        "e": (0, 50),
        "f": (9, 40),
    }
    lines = [
        make_ledger_line(None, None, buyer=buyer, category=category)
        for buyer, (gear_count, null_count) in category_counts.items()
        for category in ["Gear"] * gear_count + [None] * null_count
    ]
    groups = assign_peer_groups(make_df(spark, "ledger_lines", lines)).drop(
        "line_count"
    )
    assert_same_rows(groups, [(b, n, 0.0) for b, n in zip("abcde", [1, 2, 2, 1, 3])])


def test_peer_groups_distinguish_high_cardinality_categories(spark):
    lines = spark.range(140_000).selectExpr(
        "string(id % 7) AS buyer", "string(id) AS category"
    )
    groups = assign_peer_groups(lines)
    assert {row.group_no for row in groups.collect()} == {1, 2, 3, 4, 5, 6}
    assert_same_rows(
        groups.selectExpr("round(distance * 40000, 6)"), [(0.0,)] * 5 + [(1.0,)] * 2
    )


def test_injected_outliers_rank_first(spark):
    rng = random.Random(0)
    lines = [
        make_ledger_line(
            "2024-01-01",
            base_amount * rng.lognormvariate(0, 0.3),
            vendor=vendor,
            buyer=buyer,
        )
        for vendor, base_amount in [("Pens", 1e3), ("Cranes", 1e7), (None, -1e5)]
        for buyer in ["Harbour", "School", None] * 40
    ]
    injected = [
        make_ledger_line("2024-02-01", 1e7, vendor="Pens", invoice_no="larger"),
        make_ledger_line(None, 1e4, vendor="Cranes", invoice_no="smaller"),
        make_ledger_line(
            "2024-02-01", -2e7, vendor=None, buyer=None, invoice_no="larger"
        ),
    ]
    unscored = [
        make_ledger_line("2024-01-01", amount)
        for amount in (0, None, float("nan"), float("inf"))
    ]
    outliers = find_outlier_lines(
        make_df(spark, "ledger_lines", lines + injected + unscored)
    ).orderBy("pos")
    assert collect_tuples(outliers.select(*FIELDS)) == [
        tuple(row[name] for name in FIELDS) for row in injected
    ]
    assert all(row.departure == row.invoice_no for row in outliers.collect())
    assert outliers.first().usual_amount == pytest.approx(1e3, rel=0.2)


def test_min_score_pruning_preserves_all_outliers(spark):
    ledger = read_input_ledger(spark, data_dir("sf0.01"))
    scored_lines = find_outlier_lines(ledger, min_score=0)
    assert scored_lines.count() == ledger.where("amount != 0").count()
    assert_same_rows(
        find_outlier_lines(ledger, min_score=3),
        scored_lines.where("outlier_score >= 3"),
    )


def test_outliers_are_rare_and_ranked_consecutively(spark, folder):
    outliers = (
        estimates.line_outlier_model(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values("pos")
    )
    assert len(outliers) < 0.01 * len(read_ledger_lines(folder))
    assert list(outliers.pos) == list(range(1, len(outliers) + 1))
    assert outliers.outlier_score.is_monotonic_decreasing


def test_vendor_name_variants_resolve_to_canonical_name(spark):
    # Fictional companies with deliberately corrupted names.
    name = "Þörf hf."
    expected = {
        name: (name, "same_name"),
        " ÞÖRF\N{NO-BREAK SPACE}HF. ": (name, "spelling"),
        unicodedata.normalize("NFD", name): (name, "spelling"),
        name.encode().decode("latin-1"): (name, "spelling"),
        "?\N{REPLACEMENT CHARACTER}rf hf.": (name, "damage"),
        "Gamla hf.": (name, "name_fix"),
        "GAMLA HF.": (name, "name_fix"),
        "Torf hf.": ("Torf hf.", "same_name"),
        "Þörf ehf.": ("Þörf ehf.", "same_name"),
        "Ás": ("Ás", "same_name"),
        "Ós": ("Ós", "same_name"),
        "?s": ("?s", "same_name"),
        "Ping": ("Ping", "same_name"),
        "Pong": ("Ping", "name_fix"),
    }
    lines = [
        make_ledger_line(None, 1, vendor=vendor)
        for vendor in [*expected, name, None, *["Gamla hf."] * 5]
    ]
    fixes = {
        "Gamla hf.": "Unused hf.",
        "Unused hf.": name,
        "Ping": "Pong",
        "Pong": "Ping",
    }
    fixes = [{"bad_name": bad, "good_name": good} for bad, good in fixes.items()]
    result = resolve_vendors(
        make_df(spark, "ledger_lines", lines), make_df(spark, "name_fixes", fixes)
    )
    assert {row[0]: row[1:3] for row in collect_tuples(result)} == expected
    assert result.where(result.vendor == name).first()[3:] == (2, 7, 13)


def test_vendor_resolution_preserves_line_counts_and_applies_name_fixes(spark, folder):
    result = collect_tuples(estimates.vendor_entity_resolution(spark, folder))
    assert_same_rows(
        [(row[0], row[3]) for row in result],
        list(read_ledger_lines(folder).vendor.value_counts().items()),
    )
    canonical_names = {row[0]: row[1] for row in result}
    for fix in read_rows(folder, "name_fixes"):
        assert (
            len(
                {
                    canonical_names[name]
                    for name in fix.values()
                    if name in canonical_names
                }
            )
            <= 1
        )


def test_vendor_resolution_without_name_fixes_matches_provider_ids(spark):
    lines = read_input(spark, data_dir("sf0.01"), "provider_lines")
    resolved = resolve_vendors(lines, make_df(spark, "name_fixes", []))
    variants = (
        lines.select("vendor", "vendor_id").dropna().distinct().join(resolved, "vendor")
    )
    variants = variants.toArrow().to_pandas()

    def count_pairs(*keys: str) -> int:
        sizes = variants.groupby(list(keys)).size()
        return (sizes * (sizes - 1) // 2).sum()

    true_positives = count_pairs("vendor_id", "canonical_name")
    assert true_positives > 50
    assert true_positives >= 0.99 * count_pairs(
        "canonical_name"
    ) and true_positives >= 0.95 * count_pairs("vendor_id")


def test_connected_components_match_reference(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(700, 900))]
    edges += [(rng.randrange(300, 700), rng.randrange(300, 700)) for _ in range(200)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        find_connected_components(spark.createDataFrame(edges, "a int, b int")),
        expected,
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_facet_sizes,
        estimates.approx_category_median_mad,
        estimates.approx_frequent_vendors,
        estimates.category_prediction,
        estimates.series_forecast,
        estimates.buyer_peer_groups,
        estimates.vendor_entity_resolution,
        estimates.line_outlier_model,
    ],
)
def test_empty_ledger_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
