"""Tests for physical plan properties that jobs need in order to scale to large tables."""

import re

import pytest

from casewright.__main__ import main
from casewright.columns import PRODUCT_KEY
from casewright.operators.facts import build_fact_table
from casewright.operators.grounding import with_evaluation
from casewright.plans.flow import ReportFlow
from casewright.plans.stores import FactStore
from casewright.queries import analyses
from casewright.queries.inputs import read_report_inputs
from casewright.scratch import materialize
from casewright.session import derive_session
from casewright.sources.tables import read_rows, read_table


@pytest.fixture(scope="module")
def session(spark):
    return derive_session(spark, {"spark.sql.maxMetadataStringLength": "5000"})


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_icsr_scan_columns(plan):
    """Return the set of columns read by each scan of the icsr_rows table."""
    schemas = re.findall(r"icsr_rows\.parquet.*ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_case_volume_reads_four_columns_and_never_sorts(session, sample_dir):
    plan = get_physical_plan(analyses.case_volume(session, sample_dir))
    assert get_icsr_scan_columns(plan) == [
        {"row_seq", "product", "safetyreportid", "serious"}
    ]
    assert (
        plan.count("Exchange") == 2 and "partial_min_by" in plan and "Sort" not in plan
    )


def test_top_n_limit_is_applied_before_shuffle(session, sample_dir):
    for df in (
        analyses.top_reactions(session, sample_dir),
        build_fact_table(read_rows(session, sample_dir), PRODUCT_KEY),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(df))


def test_all_analyses_share_one_deduplication(session, sample_dir):
    plan = get_physical_plan(
        build_fact_table(read_rows(session, sample_dir), PRODUCT_KEY)
    )
    assert plan.count("Exchange hashpartitioning(safetyreportid") == 1
    assert list(map(len, get_icsr_scan_columns(plan))) == [13, 5]


@pytest.mark.parametrize("job", [analyses.demographics, analyses.age_distribution])
def test_zero_count_labels_need_no_second_scan(session, sample_dir, job):
    assert len(get_icsr_scan_columns(get_physical_plan(job(session, sample_dir)))) == 1


def test_refresh_filters_before_deduplication_without_broadcast_joins(
    unhelpful_spark, sample_dir, tmp_path
):
    rows = read_rows(unhelpful_spark, sample_dir)
    plan = get_physical_plan(
        FactStore(unhelpful_spark, tmp_path).facts_of(
            rows, materialize(rows.select("product").limit(1))
        )
    )
    dedup_input_plan = plan.partition("Exchange hashpartitioning(safetyreportid")[
        2
    ].partition("icsr_rows.parquet")[0]
    assert "LeftSemi" in dedup_input_plan


def test_snapshot_report_reads_only_required_columns_and_runs_in_jvm(
    session, sample_dir
):
    plan = get_physical_plan(
        ReportFlow(*read_report_inputs(session, sample_dir)).only("SNAPSHOT").reports()
    )
    assert get_icsr_scan_columns(plan) == [
        {"product", "serious", "patient_reaction_reactionmeddrapt"}
    ]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_grounding_check_needs_no_shuffle_and_runs_once_per_row(session, sample_dir):
    evaluated_df = with_evaluation(read_table(session, sample_dir, "draft_sections"))
    base_plan = get_physical_plan(evaluated_df)
    filtered_plan = get_physical_plan(evaluated_df.filter("NOT evaluation.is_grounded"))
    assert not re.search("Exchange|Python|Arrow", filtered_plan)
    assert filtered_plan.count("regexp_extract_all") == base_plan.count(
        "regexp_extract_all"
    )


def test_job_runs_from_command_line(spark, sample_dir, tmp_path):
    main(
        [
            "section_fanout",
            sample_dir,
            "--output",
            str(tmp_path / "out"),
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0
    assert list((tmp_path / "out").glob("*/quarantine/*.json"))
