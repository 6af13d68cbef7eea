"""Tests for the physical plan properties that determine scalability on large datasets."""

import random
import re
from datetime import date

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from spendlens import (
    Explorer,
    MonthlyLedger,
    find_anomalies,
    read_ledger,
    recorded_fetcher,
)
from spendlens.operators.availability import find_earliest_dates, build_window_manifest
from spendlens.operators.explorer import build_totals_cube
from spendlens.operators.names import (
    build_match_candidates,
    resolve_fix_chains,
    repair_names,
)
from spendlens.operators.ranking import number_rows, range_sort, top_n_per_group
from spendlens.operators.scopes import filter_ledger, match_views
from spendlens.plans import (
    anomalies,
    anomaly_views,
    drilldown,
    estimates,
    explorer,
    maintenance,
    names,
    reports,
    requests,
)
from spendlens.sources.exports import read_exports
from spendlens.sources.inputs import read_input_ledger, read_input
from spendlens.storage.lookup import (
    join_lookup,
    mark_bloom_matches,
    with_keys,
    without_keys,
)
from spendlens.storage.scratch import materialize
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    make_df,
    make_ledger_line,
    collect_tuples,
)
from tests.test_sql_statements import STATEMENTS


@pytest.fixture
def plan_of(capsys):
    def explain(rows) -> str:
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{operator_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        explorer.explorer_page,
        explorer.explorer_facets,
        explorer.ledger_display_pages,
        drilldown.drilldown_page,
        drilldown.drilldown_records,
        reports.report_page,
        reports.buyer_vendor_concentration,
        anomaly_views.anomaly_page,
        anomaly_views.anomaly_export_csv,
        anomaly_views.anomaly_invoice_drivers,
        anomalies.anomaly_after_name_repair,
        anomalies.series_starts_and_stops,
        requests.provider_window_manifest,
        requests.earliest_date_search,
        maintenance.ledger_merge_loads,
        names.corrupt_name_candidates,
        names.dimension_options,
    ],
)
def test_results_do_not_depend_on_size_or_partitioning(
    spark, odd_dir, nothing_is_small, query
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, STATEMENTS[query])


def max_partition_size(rows) -> int:
    sizes_df = rows.select(spark_partition_id().alias("task")).groupBy("task").count()
    return max(size for _, size in collect_tuples(sizes_df))


@pytest.fixture
def lopsided(spark):
    """Return a skewed, multi-partition DataFrame in which half the rows share one ``value``."""
    return spark.range(0, 30_000, numPartitions=30).selectExpr(
        "'all' AS view", "if(id % 2 = 0, 7, id) AS value"
    )


def test_duplicate_sort_keys_are_distributed_and_numbered_sequentially(
    spark, nothing_is_small
):
    df = spark.range(30_000).selectExpr(
        "'all' AS view", "if(id % 2 = 0, 7, id) AS value"
    )
    assert max_partition_size(range_sort(df, ["value"])) < 3_000
    numbered_df = number_rows(df, ["view"], ["value"]).select("pos", "value")
    assert sorted(collect_tuples(numbered_df)) == list(
        enumerate(sorted(v for _, v in collect_tuples(df)), 1)
    )


@pytest.mark.parametrize("groups", [2_000, 6_000])
def test_cube_partition_size_stays_bounded_as_ledger_grows(
    spark, monkeypatch, plan_of, groups
):
    monkeypatch.setattr("spendlens.operators.explorer.CUBE_GROUPS_PER_TASK", 150)
    ledger_df = spark.range(groups).selectExpr(
        "make_date(2020 + int(id % 3), 1, 1) AS paid_on",
        "string(if(id % 2 = 0, 7, id)) AS buyer",
        "string(id) AS vendor",
        "string(id % 50) AS category",
        "1D AS amount",
    )
    cube_df = build_totals_cube(ledger_df)
    assert max_partition_size(cube_df) <= 16 * 150
    assert "ENSURE_REQUIREMENTS" not in plan_of(cube_df)


def test_cube_aggregates_correctly_across_slices(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("spendlens.operators.explorer.CUBE_GROUPS_PER_TASK", 10)
    query = explorer.explorer_totals_cube
    assert_matches_sql(query(spark, odd_dir), odd_dir, STATEMENTS[query])


def count_by_value(rows):
    return rows.groupBy("value").agg(expr("count(*) AS line_count"))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("known", ["value % 3 != 0", "value != 7"])
def test_join_lookup_distributes_hot_key_across_partitions(
    lopsided, nothing_is_small, how, known
):
    lookup_df = materialize(lopsided.filter(known).groupBy("value").count())
    joined_df = join_lookup(
        lopsided, lookup_df, ["value"], count_by_value(lopsided), how
    )
    assert max_partition_size(joined_df) < 3_000
    assert_same_rows(joined_df, lopsided.join(lookup_df, "value", how))


def test_join_lookup_returns_all_matches_for_duplicate_keys(spark, nothing_is_small):
    df = spark.range(600).selectExpr("nullif(id % 6, 0) AS value", "id")
    lookup_df = materialize(df.groupBy("value", expr("id < 300 AS is_early")).count())
    joined_df = join_lookup(df, lookup_df, ["value"], count_by_value(df), "left")
    assert_same_rows(joined_df, df.join(lookup_df, "value", "left"))


@pytest.mark.parametrize("busy_name", ["'Harbour'", "NULL"])
def test_repair_names_avoids_skew_on_unmatched_hot_key(
    spark, lopsided, nothing_is_small, busy_name
):
    df = lopsided.selectExpr(f"if(value = 7, {busy_name}, string(value)) AS buyer")
    fixes_df = make_df(spark, "name_fixes", [{"bad_name": "9", "good_name": "Nine"}])
    repaired_df = repair_names(df, fixes_df, ["buyer"])
    assert max_partition_size(repaired_df.filter("NOT buyer <=> 'Nine'")) < 3_000
    assert_same_rows(repaired_df, df.replace("9", "Nine"))


def test_match_views_avoids_skew_on_unfiltered_view(spark, lopsided, nothing_is_small):
    views_df = spark.createDataFrame([(1, None), (2, 9)], "view_id int, want_value int")
    matched_df = match_views(lopsided, views_df)
    assert max_partition_size(matched_df) < 6_000
    assert_same_rows(matched_df.groupBy("view_id").count(), [(1, 30_000), (2, 1)])


@pytest.mark.parametrize(
    "query",
    [
        estimates.category_prediction,
        estimates.line_outlier_model,
        estimates.buyer_peer_groups,
    ],
)
def test_models_do_not_depend_on_size_or_partitioning(spark, request, query):
    expected = collect_tuples(query(spark, data_dir("sf0.001")))
    request.getfixturevalue("nothing_is_small")
    assert expected
    assert_same_rows(query(spark, data_dir("sf0.001")), expected)


@pytest.mark.parametrize("count", [5, 1500])
def test_top_n_per_group_handles_large_group(spark, count):
    df = spark.range(20_000).selectExpr("id < 3 AS small", "id")
    expected = [(True, 2 - n, n + 1) for n in range(3)]
    expected += [(False, 19_999 - n, n + 1) for n in range(count)]
    assert_same_rows(top_n_per_group(df, ["small"], [desc("id")], count), expected)


def test_top_n_applies_partial_limit_before_shuffle(spark, odd_dir, plan_of):
    assert "500, Partial" in plan_of(drilldown.drilldown_all_parents(spark, odd_dir))


def test_filters_are_pushed_down_to_scan(spark, odd_dir, plan_of):
    plan = plan_of(
        filter_ledger(read_input_ledger(spark, odd_dir), year=2021, buyer="Höfn")
    )
    assert (
        "GreaterThanOrEqual(paid_on,2021-01-01)" in plan
        and "EqualTo(buyer,Höfn)" in plan
    )


def test_explorer_page_pushes_down_date_filter(spark, odd_dir, plan_of):
    plan = plan_of(Explorer(read_input_ledger(spark, odd_dir)).page(page_size=1))
    assert "EqualTo(paid_on,2025-11-28)" in plan and "IsNull(paid_on)" not in plan


def test_find_anomalies_uses_two_shuffles_and_prunes_columns(spark, odd_dir, plan_of):
    plan = plan_of(find_anomalies(read_input_ledger(spark, odd_dir)))
    assert (steps(plan, "Scan"), steps(plan, "Exchange"), steps(plan, "Join")) == (
        1,
        2,
        0,
    )
    assert "invoice_no" not in plan


def test_view_matching_avoids_nested_loop_join(spark, odd_dir, plan_of):
    plan = plan_of(drilldown.drilldown_yearly(spark, odd_dir))
    assert steps(plan, "HashJoin") == steps(plan, "Join") == 1


def test_text_formats_are_read_in_one_scan_without_python_udfs(spark, odd_dir, plan_of):
    files_df = read_input(spark, odd_dir, "raw_files")
    plan = plan_of(
        read_exports(files_df, ["delimited", "json"]).filter("status = 'ok'")
    )
    assert (steps(plan, "Scan"), steps(plan, "Python"), plan.count("from_json(")) == (
        1,
        0,
        1,
    )


def test_resolve_fix_chains_handles_long_chains_and_cycles(spark):
    fixes = [{"bad_name": str(n), "good_name": str(n + 1)} for n in range(1000)]
    fixes += [
        {"bad_name": f"loop {n}", "good_name": f"loop {(n + 1) % 37}"}
        for n in range(90)
    ]
    expected = [(str(n), "1000", 1000 - n, False) for n in range(1000)]
    expected += [(f"loop {n}", None, None, True) for n in range(90)]
    assert_same_rows(resolve_fix_chains(make_df(spark, "name_fixes", fixes)), expected)


@pytest.mark.parametrize(
    "query",
    [
        drilldown.drilldown_selection,
        drilldown.drilldown_page,
        drilldown.drilldown_yearly,
        drilldown.drilldown_records,
        drilldown.drilldown_export_csv,
    ],
)
def test_drilldowns_push_down_parent_filters(
    spark, odd_dir, plan_of, monkeypatch, query
):
    plans = []

    def spy_match_views(rows, views):
        plans.append(plan_of(rows))
        return match_views(rows, views)

    for module in ("drilldown", "scopes"):
        monkeypatch.setattr(
            f"spendlens.operators.{module}.match_views", spy_match_views
        )
    query(spark, odd_dir)
    assert plans and all(
        re.search(r"PushedFilters: .*In\(buyer, ", plan) for plan in plans
    )


def test_year_filter_prunes_partitions_and_includes_late_arriving_lines(
    spark, tmp_path
):
    late_line = make_ledger_line("2021-12-31", 3, chunk_from=date(2023, 5, 1))
    lines = [
        make_ledger_line("2021-01-01", 1),
        make_ledger_line("2022-01-01", 2),
        late_line,
        make_ledger_line(None, 4),
    ]
    MonthlyLedger(spark, str(tmp_path)).overwrite(make_df(spark, "ledger_lines", lines))
    ledger_df = read_ledger(spark, str(tmp_path))
    # Corrupt this partition so that the read fails unless it is pruned.
    for path in tmp_path.glob("_data/*/part_month=2022-01-01/*.parquet"):
        path.write_bytes(bytes(path.stat().st_size))
    assert_same_rows(
        filter_ledger(ledger_df, year=2021).select("amount"), [(1.0,), (3.0,)]
    )
    page_df = Explorer(ledger_df, year=2021).page()
    assert (
        collect_tuples(page_df.select("amount")) == [(3.0,), (1.0,)]
        and "paid_span" not in page_df.columns
    )


def test_names_are_repaired_in_one_scan(spark, odd_dir, nothing_is_small, plan_of):
    fixes_df = read_input(spark, odd_dir, "name_fixes")
    repaired_df = repair_names(
        read_input_ledger(spark, odd_dir), fixes_df, ["buyer", "vendor", "category"]
    )
    assert len(re.findall("ReadSchema: .*invoice_no", plan_of(repaired_df))) == 1


def test_match_candidates_avoid_all_pairs_comparison(spark):
    # Generate synthetic names, then add corrupted copies of a fifth of them.
    rng = random.Random(0)
    clean_names = [
        "".join(rng.choices("абвгдежзиклмнопрстуф", k=12)) for _ in range(20_000)
    ]
    corrupt_names = [
        "".join("?" if rng.random() < 0.2 else c for c in name)
        for name in clean_names[:4000]
    ]
    rows = [("vendor", name, 1) for name in {*clean_names, *corrupt_names}]
    _, candidates_df = build_match_candidates(
        spark.createDataFrame(rows, ["dim", "name", "line_count"])
    )
    assert 3500 < candidates_df.count() < len(clean_names)


def test_duplicate_requests_are_distributed_across_partitions(
    spark, odd_dir, lopsided, nothing_is_small
):
    requests_df = lopsided.selectExpr(
        "monotonically_increasing_id() AS load_id",
        "'2024-01-01' AS date_from",
        "'2024-01-31' AS date_to",
        "value - 6 AS org_id",
        *(f"bigint(NULL) AS {name}" for name in ("vendor_id", "type_id")),
        "true AS exact_day",
    )
    lines_df = read_input(spark, odd_dir, "provider_lines")
    manifest_df = build_window_manifest(requests_df, lines_df)
    earliest_df = find_earliest_dates(requests_df, lines_df, date.max)
    for result_df in (
        manifest_df.filter("line_count > 0"),
        earliest_df.filter("status = 'found'"),
    ):
        assert result_df.count() >= 15_000 and max_partition_size(result_df) < 3_000


def test_bloom_filter_limits_shuffled_rows_for_semi_and_anti_joins(
    spark, nothing_is_small
):
    df = spark.range(50_000).selectExpr("'x' AS `odd.name`", "nullif(id, 1) AS id")
    keys_df = materialize(spark.range(0, 50_000, 10))
    assert 5000 <= mark_bloom_matches(df, keys_df).filter("_may_match").count() < 5100
    assert_same_rows(with_keys(df, keys_df), df.filter("id % 10 = 0"))
    assert_same_rows(without_keys(df, keys_df), df.filter("NOT id % 10 <=> 0"))


def test_response_bodies_bucketed_by_id_are_not_shuffled(
    spark, odd_dir, tmp_path, nothing_is_small, plan_of
):
    responses_df = read_input(spark, odd_dir, "export_responses")
    responses_df.write.bucketBy(4, "response_id").saveAsTable(
        "responses", path=str(tmp_path)
    )
    fetch = recorded_fetcher(spark.table("responses"))
    fetched_df = fetch(responses_df.select("load_id", "window_label"))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(fetched_df))
    assert shuffle_inputs and not any(
        "content" in columns for columns in shuffle_inputs
    )
