"""Tests for anomaly detection on synthetic series and for views with no SQL equivalent."""

import json
import random
from collections import defaultdict
from statistics import median

import pytest

from spendlens import FlagBrowser, Limits, find_anomalies
from spendlens.operators.anomalies import explain_flag_decisions, yearly_totals
from spendlens.operators.anomaly_studies import (
    offset_by_other_vendors,
    find_masked_anomalies,
    find_series_starts_and_stops,
)
from spendlens.operators.anomaly_views import with_history
from spendlens.plans import anomalies, anomaly_views
from tests.support import (
    assert_same_rows,
    make_df,
    make_ledger_line,
    read_rows,
    run_sql,
    make_yearly_lines,
    collect_tuples,
)

# Yearly totals in millions, and the expected verdict for the last year.
CASES = {
    "spike": ([10, 11, 12, 13, 40], "flagged"),
    "drop": ([40, 42, 43, 45, 10], "flagged"),
    "negative base": ([-10, -11, -12, -13, -40], "flagged"),
    "four years": ([10, 11, 12, 40], "flagged"),
    "on the amount limits": ([1.7, 1.8, 1.9, 2, 7], "flagged"),
    "on the ratio limit": ([19.4, 19.5, 19.8, 20, 25], "flagged"),
    "one year": ([10], "no_prior"),
    "after a year without amounts": ([10, 11, 12, None, 40], "no_prior"),
    "three years": ([10, 11, 40], "short_series"),
    "after a zero": ([1, 1.1, 1.2, 0, 40], "no_ratio"),
    "small ratio": ([100, 101, 103, 104, 124], "small_ratio"),
    "constant": ([10, 10, 10, 10, 40], "no_spread"),
    "volatile": ([10, 20, 10, 20, 10], "small_z"),
    "small prior": ([1, 1.1, 1.2, 1.3, 40], "small_prior"),
    "small change": ([2, 2.2, 2.4, 2.6, 7], "small_change"),
}
SPIKE = CASES["spike"][0]


def make_ledger_df(spark, totals_by_vendor: dict):
    lines = (
        make_yearly_lines(totals, vendor=vendor)
        for vendor, totals in totals_by_vendor.items()
    )
    return make_df(spark, "ledger_lines", sum(lines, []))


def test_each_threshold_applies_independently(spark):
    ledger = make_ledger_df(
        spark, {name: totals for name, (totals, _) in CASES.items()}
    )
    verdicts = (
        explain_flag_decisions(yearly_totals(ledger))
        .orderBy("year")
        .select("vendor", "verdict")
    )
    assert dict(collect_tuples(verdicts)) == {
        name: verdict for name, (_, verdict) in CASES.items()
    }
    flagged = [(name,) for name, (_, verdict) in CASES.items() if verdict == "flagged"]
    assert_same_rows(find_anomalies(ledger).select("vendor"), flagged)


def test_find_anomalies_compares_across_year_gaps_and_skips_null_keys(spark):
    lines = (
        make_yearly_lines([-10, -11, -12, -13])
        + [make_ledger_line("2025-01-01", -20e6)] * 2
        + [make_ledger_line(None, 1e9)]
    )
    flags = find_anomalies(
        make_df(spark, "ledger_lines", lines + make_yearly_lines(SPIKE, vendor=None))
    )
    expected_metrics = (-40e6, -13e6, -27e6, -27 / 13, 27e6, "decrease", 27 / 13)
    assert_same_rows(flags, [(2025, "Harbour", "Ropes", "Gear", *expected_metrics)])


def test_thresholds_are_configurable(spark):
    ledger = make_ledger_df(spark, {"small": CASES["small prior"][0]})
    assert find_anomalies(ledger, Limits(min_prior=1_300_000)).count() == 1


def test_vendor_switch_offsets_flagged_change(spark):
    ledger = make_ledger_df(
        spark, {"new": [10, 11, 12, 13, 40], "old": [30, 30, 30, 20]}
    )
    assert collect_tuples(
        offset_by_other_vendors(ledger).drop("buyer", "category")
    ) == [(2022, "new", 27e6, -20e6, 20 / 27)]


def test_series_starts_and_stops_require_active_buyer(spark):
    lines = make_yearly_lines([9, 9, 9, 9, 9]) + make_yearly_lines(
        [7], 2019, vendor="Cranes"
    )
    lines += make_yearly_lines([1, 6], 2021, vendor="Cranes") + make_yearly_lines(
        [8], 2020, buyer="School"
    )
    assert_same_rows(
        find_series_starts_and_stops(make_df(spark, "ledger_lines", lines)).drop(
            "buyer", "category"
        ),
        [
            (2019, "Cranes", "started", 7e6, False),
            (2020, "Cranes", "stopped", -7e6, True),
        ],
    )


def reference_iterative_anomalies(totals: dict[int, float | None]) -> list[tuple]:
    years = sorted(totals)
    changes = {
        year: (
            (totals[year] - totals[prior_year]) / abs(totals[prior_year]),
            totals[prior_year],
        )
        for prior_year, year in zip(years, years[1:])
        if totals[prior_year] and totals[year] is not None
    }
    all_flags, pass_no = [], 1
    while len(years) >= 4 and len(changes) >= 3:
        median_ratio = median(ratio for ratio, _ in changes.values())
        mad = median(abs(ratio - median_ratio) for ratio, _ in changes.values())
        new_flags = [
            (year, pass_no, ratio, 0.6745 * (ratio - median_ratio) / mad)
            for year, (ratio, prior) in changes.items()
            if mad and abs(0.6745 * (ratio - median_ratio) / mad) >= 3.5
            if abs(ratio) >= 0.25
            and abs(prior) >= 2e6
            and abs(totals[year] - prior) >= 5e6
        ]
        if not new_flags:
            break
        all_flags, pass_no = all_flags + new_flags, pass_no + 1
        changes = {
            year: change
            for year, change in changes.items()
            if year not in [f[0] for f in new_flags]
        }
    return all_flags


def assert_iterative_anomalies(result, yearly) -> list[tuple]:
    totals = defaultdict(dict)
    for year, *key, total, _ in collect_tuples(yearly):
        totals[*key][year] = total
    expected = [
        (year, *key, *rest)
        for key in totals
        for year, *rest in reference_iterative_anomalies(totals[key])
    ]
    assert_same_rows(result, expected)
    return expected


def test_iterative_detection_matches_reference(spark, folder):
    yearly = yearly_totals(spark.read.parquet(f"{folder}/ledger_lines.parquet"))
    assert assert_iterative_anomalies(anomalies.anomaly_peeling(spark, folder), yearly)


def test_iterative_detection_runs_until_no_new_flags(spark):
    rng = random.Random(0)
    heavy_tailed_totals = {
        str(n): [50 * rng.paretovariate(0.7) for _ in range(n % 25)] for n in range(200)
    }
    yearly = yearly_totals(make_ledger_df(spark, heavy_tailed_totals))
    assert (
        max(
            row[4]
            for row in assert_iterative_anomalies(find_masked_anomalies(yearly), yearly)
        )
        >= 4
    )


def test_history_is_list_sorted_by_year(spark):
    ledger = make_ledger_df(spark, {"a": [None, *SPIKE]})
    flags = find_anomalies(ledger)
    yearly = yearly_totals(ledger)
    history = FlagBrowser(flags).page(yearly=yearly).first().history
    assert (
        history[:2] == [(2018, 0.0, ""), (2019, 10e6, "10.000.000")]
        and len(history) == 6
    )
    assert with_history(flags, yearly.limit(0)).first().history == []


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, ["a b", "Ás", "as", "Öl", "Zeta", "Þór"]),
        ({"descending": True}, ["Þór", "Zeta", "Öl", "Ás", "as", "a b"]),
        ({"locale": "is"}, ["a b", "as", "Ás", "Zeta", "Þór", "Öl"]),
    ],
)
def test_text_sort_uses_collation_and_breaks_ties_by_rank(spark, options, expected):
    vendors_by_rank = ["Zeta", "Ás", "Þór", "as", "Öl", "a b"]
    ledger = make_ledger_df(
        spark, {name: [10, 11, 12, 90 - n] for n, name in enumerate(vendors_by_rank)}
    )
    sorted_flags = FlagBrowser(find_anomalies(ledger)).sorted_by("vendor", **options)
    assert [row.vendor for row in sorted_flags.collect()] == expected


def test_saved_views_sort_by_configured_column(spark, odd_dir):
    ranked = (
        run_sql(odd_dir, anomaly_views.ANOMALY_EXPORT_CSV_SQL)
        .sort_by("pos")
        .to_pylist()
    )
    result = anomaly_views.anomaly_resort(spark, odd_dir)
    expected = []
    for view in read_rows(odd_dir, "anomaly_views"):
        flags = [flag for flag in ranked if flag["view_id"] == view["view_id"]]
        flags.sort(
            key=lambda flag: flag.get(view["sort_by"], 0),
            reverse=bool(view["sort_desc"]),
        )
        numbered = (flag | {"pos": pos} for pos, flag in enumerate(flags, 1))
        expected += [tuple(flag[name] for name in result.columns) for flag in numbered]
    assert_same_rows(result, expected)


def test_trend_json_matches_trend_sql(spark, folder):
    trend = sorted(collect_tuples(run_sql(folder, anomaly_views.ANOMALY_TREND_SQL)))
    charts = collect_tuples(anomaly_views.anomaly_trend_json(spark, folder))
    assert len(charts) == len(read_rows(folder, "anomaly_views"))
    for view_id, *json_arrays in charts:
        expected = [
            (str(year), *sums) for view, year, *sums in trend if view == view_id
        ]
        assert list(zip(*map(json.loads, json_arrays), strict=True)) == expected
