"""Tests that use small tables to exercise code paths normally reached only by large or skewed data."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from casewright.operators.calendars import (
    count_interval_and_cumulative,
    count_cases_per_window,
)
from casewright.operators.cleaning import clean_events
from casewright.operators.components import connected_components
from casewright.operators.dictionary import resolve_organ_classes
from casewright.operators.duplicates import find_probable_duplicates
from casewright.operators.joins import (
    ROWS_PER_SALT_SETTING,
    null_safe_join,
    prefilter_by_keys,
    skew_join,
)
from casewright.operators.signals import find_co_reported_reactions
from casewright.operators.sizing import estimate_size_bytes
from casewright.operators.sketches import (
    estimate_case_counts,
    find_frequent_reactions,
    build_yearly_case_sketches,
)
from casewright.scratch import materialize
from casewright.session import derive_session
from tests.builders import make_string_df, table, collect_sorted_tuples


def make_skewed_df(spark):
    """Return a DataFrame in which a third of the rows have key 0 and a third have a null key."""
    return spark.range(3_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "'x' AS other"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unhelpful_spark, how):
    left = make_skewed_df(unhelpful_spark)
    right = unhelpful_spark.range(60).selectExpr(
        "nullif(id div 2, 9) AS key", "'x' AS other", "id AS value"
    )
    salted = skew_join(left, right, ["key", "other"], how, rows_per_salt=50)
    assert collect_sorted_tuples(salted) == collect_sorted_tuples(
        null_safe_join(left, right, ["key", "other"], how)
    )


def test_salted_join_spreads_hot_key_across_partitions(unhelpful_spark):
    right = unhelpful_spark.range(10).selectExpr("id AS key")
    joined = skew_join(
        make_skewed_df(unhelpful_spark), right, ["key"], rows_per_salt=20
    ).filter("key = 0")
    partition_sizes = Counter(
        row[0] for row in joined.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 1_000
    assert max(partition_sizes.values()) <= 2.5 * 1_000 / min(
        8, unhelpful_spark.sparkContext.defaultParallelism
    )


def test_salting_is_configurable_per_session_and_needs_no_python_workers(
    unhelpful_spark,
):
    def get_join_plan(session) -> str:
        joined = skew_join(
            make_skewed_df(session), session.range(10).selectExpr("id AS key"), ["key"]
        )
        return joined._jdf.queryExecution().executedPlan().toString()

    salted_plan = get_join_plan(
        derive_session(unhelpful_spark, {ROWS_PER_SALT_SETTING: "50"})
    )
    assert "_salt" in salted_plan and "ExistingRDD" not in salted_plan
    assert "_salt" not in get_join_plan(unhelpful_spark)


def test_derived_session_inherits_library_settings(spark):
    parent_session = derive_session(spark, {ROWS_PER_SALT_SETTING: "50"})
    assert derive_session(parent_session, {}).conf.get(ROWS_PER_SALT_SETTING) == "50"


def test_prefilter_by_keys_filters_with_and_without_broadcast(spark, unhelpful_spark):
    assert [
        prefilter_by_keys(session.range(9), session.range(2)).count()
        for session in (spark, unhelpful_spark)
    ] == [2, 2]


def test_salted_join_evaluates_expensive_left_side_once(unhelpful_spark):
    row_counter = unhelpful_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    left = make_skewed_df(unhelpful_spark).mapInArrow(
        count_rows, make_skewed_df(unhelpful_spark).schema
    )
    skew_join(
        left,
        unhelpful_spark.range(10).selectExpr("id AS key"),
        ["key"],
        rows_per_salt=50,
    ).collect()
    assert row_counter.value == 3_000


def test_table_with_underestimated_size_is_not_broadcast(spark):
    session = derive_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"})
    texts = materialize(
        session.range(1_000).selectExpr("id", "repeat('text ', 1000) || id AS text")
    )
    joined = skew_join(session.range(10**6), texts, ["id"])
    assert (
        estimate_size_bytes(texts) < 2**20
        and "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    )


def test_window_counts_scale_to_case_with_many_dates_and_far_future_window(spark):
    events = spark.range(100_000).selectExpr(
        "'P' AS product",
        "CAST(NULL AS string) AS safetyreportid",
        "id * 7919 % 100003 AS row_seq",
        "date_add(DATE'2000-01-01', CAST(id AS int)) AS received_on",
        "id = 0 AS is_serious",
        "'Rash' AS reaction",
    )
    start_dates = [date(2000, 1, 1) + timedelta(days) for days in range(20)]
    future_window = {"product": "other", "start_date": date(9999, 1, 1)}
    windows = table(
        spark,
        "reporting_windows",
        [*({"start_date": start} for start in start_dates), future_window],
    )
    assert collect_sorted_tuples(
        count_cases_per_window(events, windows, ["product"]).drop("product")
    ) == [
        *((i + 1, 100_000 - i, 1, int(i == 0)) for i in range(20)),
        (21, 0, 0, 0),
    ]


def test_overlapping_windows_do_not_fan_out_daily_counts(spark):
    days = spark.range(50_000).selectExpr(
        "id", "'P' AS product", "date_add(DATE'2000-01-01', CAST(id AS int)) AS day"
    )
    events = days.selectExpr(
        "product", "day AS received_on", "true AS is_serious", "'Rash' AS reaction"
    )
    windows = days.selectExpr(
        "id AS window_id",
        "product",
        "day AS start_date",
        "CAST(NULL AS date) AS end_date",
    )
    counts = count_interval_and_cumulative(events, windows, ["product"])
    assert (
        counts.filter(
            "interval_rows = 50000 - window_id AND cumulative_serious = 50000"
        ).count()
        == 50_000
    )


@pytest.mark.parametrize(("window_count", "fits"), [(5_000, True), (50_000, False)])
def test_calendar_is_broadcast_only_below_threshold_and_never_after_explode(
    spark, monkeypatch, window_count, fits
):
    session = derive_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"})
    days = session.range(window_count).selectExpr(
        "id",
        "string(id div 50) AS product",
        "date_add(DATE'2000-01-01', CAST(id % 50 AS int)) AS day",
    )
    events = materialize(
        days.selectExpr(
            "product", "day AS received_on", "true AS is_serious", "'Rash' AS reaction"
        )
    )
    windows = materialize(
        days.selectExpr(
            "id AS window_id", "product", "day AS start_date", "day AS end_date"
        )
    )
    # Disable intermediate materialization so that every join appears in a single plan.
    monkeypatch.setattr("casewright.operators.calendars.materialize", lambda df: df)
    counts = count_interval_and_cumulative(events, windows, ["product"])
    plan_lines = counts._jdf.queryExecution().executedPlan().toString().splitlines()
    broadcast_joins = [
        line for line in plan_lines if "BroadcastHashJoin" in line and "Inner" in line
    ]
    assert estimate_size_bytes(windows) < 2**20
    assert len(broadcast_joins) == int(fits) and not any(
        "cell" in line for line in broadcast_joins
    )
    assert (
        counts.filter(
            "interval_rows = 1 AND cumulative_rows = window_id % 50 + 1"
        ).count()
        == window_count
    )


@pytest.mark.parametrize(
    ("session", "by"),
    [("spark", ["product"]), ("unhelpful_spark", ["product"]), ("spark", [])],
)
def test_interval_and_cumulative_counts_match_reference_implementation(
    request, session, by
):
    spark = request.getfixturevalue(session)
    rng = random.Random(6)
    days = [
        date(1, 1, 1),
        *(date(1969, 12, 25) + timedelta(offset) for offset in range(14)),
        date(9999, 12, 31),
    ]
    choices = (
        ["P", "no calendar", None],
        ["Rash", "rash", "Cough", "", None],
        [*days, None],
        [True, False],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(150)]
    periods = [
        (product, start, end)
        for product in ("P", "no rows", None)
        for start in days
        for end in [*days, None]
    ]
    calendar = [
        (window_id, *period)
        for window_id, period in enumerate([*periods, *periods[:20]])
    ]
    events = spark.createDataFrame(
        rows, "product string, reaction string, received_on date, is_serious boolean"
    )
    windows = spark.createDataFrame(
        calendar, "window_id long, product string, start_date date, end_date date"
    )

    def compute_expected_rows(
        window_id: int, product: str | None, start: date, end: date | None
    ):
        rows_to_date = [
            row[1:]
            for row in rows
            if (row[0] == product or not by) and row[2] and row[2] <= (end or date.max)
        ]
        for reaction in {
            name for name, day, _ in rows_to_date if name is not None and day >= start
        }:
            cumulative_flags = [
                serious for name, _, serious in rows_to_date if name == reaction
            ]
            interval_flags = [
                serious
                for name, day, serious in rows_to_date
                if name == reaction and day >= start
            ]
            yield window_id, reaction, len(interval_flags), sum(interval_flags), len(
                cumulative_flags
            ), sum(cumulative_flags)

    actual = count_interval_and_cumulative(events, materialize(windows), by).drop(*by)
    assert collect_sorted_tuples(actual) == sorted(
        row for window in calendar for row in compute_expected_rows(*window)
    )


def test_overlapping_windows_do_not_fan_out_multi_day_cases(spark):
    date_expr = "date_add(DATE'2000-01-01', CAST({} AS int))".format
    events = spark.range(200_000).selectExpr(
        "'P' AS product",
        "string(id div 2) AS safetyreportid",
        "id AS row_seq",
        f"{date_expr('id div 2 + id % 2')} AS received_on",
        "id % 2 = 1 AS is_serious",
    )
    windows = spark.range(1, 100_001).selectExpr(
        "id AS window_id",
        "'P' AS product",
        f"{date_expr('id')} AS start_date",
        "CAST(NULL AS date) AS end_date",
    )
    has_expected_counts = "row_count = 2 * total_cases - 1 AND total_cases = 100001 - window_id AND serious_cases = 1"
    assert (
        count_cases_per_window(events, windows, ["product"])
        .filter(has_expected_counts)
        .count()
        == 100_000
    )


def test_case_counts_use_first_row_of_each_case_in_window(spark):
    rng = random.Random(4)
    days = [
        date(1, 1, 1),
        *(date(1969, 12, 20) + timedelta(offset) for offset in range(24)),
        date(9999, 12, 31),
    ]
    rows = [
        ("P", str(rng.randrange(25)), row_seq, rng.choice(days), rng.random() < 0.5)
        for row_seq in range(150)
    ]
    periods = [(start, end) for start in days for end in [*days, None]]
    events = spark.createDataFrame(
        rows,
        "product string, safetyreportid string, row_seq long, received_on date, is_serious boolean",
    )
    windows = table(
        spark,
        "reporting_windows",
        [{"start_date": start, "end_date": end} for start, end in periods],
    )

    def compute_expected_counts(start: date, end: date | None) -> tuple[int, int, int]:
        window_rows = [
            (case, serious)
            for _, case, _, day, serious in rows
            if start <= day <= (end or date.max)
        ]
        first_flag_by_case = dict(reversed(window_rows))
        return (
            len(window_rows),
            len(first_flag_by_case),
            sum(first_flag_by_case.values()),
        )

    actual = (
        count_cases_per_window(events, windows, ["product"]).drop("product").collect()
    )
    assert sorted(actual) == [
        (window_id, *compute_expected_counts(*period))
        for window_id, period in enumerate(periods, 1)
    ]


def test_connected_components_handles_chains_stars_and_cycles_without_local_contraction(
    spark,
):
    rng = random.Random(3)
    nodes = [f"n{number:04d}" for number in rng.sample(range(10_000), 400)]
    chain = nodes[:60]
    star = sorted(nodes[60:160], reverse=True)
    cycle = sorted(nodes[160:200])
    remaining = nodes[200:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [rng.sample(remaining, 2) for _ in range(90)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    src_nodes, dst_nodes = zip(*edges)
    session = derive_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    )
    actual = connected_components(
        make_string_df(session, one=src_nodes, other=dst_nodes),
        "one",
        "other",
        edges_per_chunk=1,
    )
    assert collect_sorted_tuples(actual) == sorted(
        (node, min(component)) for node, component in components.items()
    )


@pytest.mark.parametrize("depth", [3, 4, 70])
def test_organ_classes_resolve_at_any_hierarchy_depth(spark, depth):
    chain = [
        {
            "term_code": n + 1,
            "term_name": "g",
            "term_kind": "grouping",
            "parent_code": n,
        }
        for n in range(depth)
    ]
    terms = [*chain, {"term_code": 0, "term_name": "Skin", "term_kind": "organ_class"}]
    resolved = resolve_organ_classes(table(spark, "reaction_terms", terms))
    assert collect_sorted_tuples(resolved.groupBy("organ_class").count()) == [
        ("Skin", depth + 1)
    ]


@pytest.mark.parametrize("min_cases", [1, 3])
def test_co_reported_counts_include_all_pairs_from_cases_with_many_reactions(
    spark, min_cases
):
    rng = random.Random(5)
    terms = [f"r{i:02d}" for i in range(40)]
    cases = [terms, terms[5:], terms[:20], *[rng.sample(terms, 3) for _ in range(30)]]
    rows = [
        {"id": str(case_id), "reaction": term}
        for case_id, case in enumerate(cases)
        for term in case
    ]
    pair_counts = Counter(
        pair for case in cases for pair in combinations(sorted(case), 2)
    )
    actual = find_co_reported_reactions(
        clean_events(table(spark, "icsr_rows", rows)), min_cases
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_cases
    )
    assert (
        collect_sorted_tuples(actual.select("reaction_a", "reaction_b", "cases_both"))
        == expected
    )


def test_large_block_of_probable_duplicates_yields_each_pair_once(unhelpful_spark):
    patient = {
        "age": "64",
        "sex": "male",
        "country": "FR",
        "reaction": "Rash",
        "receivedate": "20240115",
    }
    events = clean_events(
        table(
            unhelpful_spark,
            "icsr_rows",
            [patient | {"id": str(n)} for n in range(1_200)],
        )
    )
    assert (
        find_probable_duplicates(events).select("case_a", "case_b").distinct().count()
        == 1_200 * 1_199 // 2
    )
    assert find_probable_duplicates(events).count() == 1_200 * 1_199 // 2


def test_finds_frequent_reactions_when_cardinality_exceeds_sketch_capacity(spark):
    term_expr = "CASE WHEN id % 1000 < 330 THEN 'hot' WHEN id % 1000 < 335 THEN 'edge' WHEN id % 1000 < 338 THEN 'below' END"
    events = spark.range(1_500_000).selectExpr(
        f"coalesce({term_expr}, string(id)) AS reaction"
    )
    edge_row, hot_row = collect_sorted_tuples(find_frequent_reactions(events))
    assert (edge_row[0], hot_row[0], hot_row[2]) == ("edge", "hot", 1_500_000)
    assert abs(edge_row[1] - 7_500) <= 1_500 and abs(hot_row[1] - 495_000) <= 1_500


def test_case_sketches_merge_across_years(spark):
    events = spark.range(300_000).selectExpr(
        "string(id % 200000) AS safetyreportid",
        "'Rash' AS reaction",
        "timestamp_seconds(id div 150000 * 4e7) AS loaded_at",
    )
    estimates = {
        row.period: row.approx_cases
        for row in estimate_case_counts(build_yearly_case_sketches(events)).collect()
    }
    assert estimates == pytest.approx(
        {"1970": 150_000, "1971": 150_000, "all": 200_000}, rel=0.03
    )
