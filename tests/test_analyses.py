"""Tests for cleaning, the standard analyses and the fact table, using hand-computed expected results."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from casewright.columns import AGE, CASE_ID, OUTCOME, RECEIVED, SERIOUS, SEX
from casewright.operators import analyses
from casewright.operators.cases import get_first_rows
from casewright.operators.cleaning import clean_events, normalize_columns
from casewright.operators.dictionary import split_reactions
from casewright.operators.facts import TREND_ANALYSES, Analysis, build_fact_table
from casewright.operators.quality import count_case_conflicts
from casewright.operators.tallies import CASES, ROWS, CountSpec
from casewright.sources.tables import read_rows
from tests.builders import make_arrow_table, table, collect_sorted_tuples

SAMPLE_COLUMNS = (
    "id",
    "receivedate",
    "serious",
    "age",
    "sex",
    "country",
    "reaction",
    "outcome",
    "seriousnessdeath",
)
SAMPLE_ROWS = [
    ("C1", "20240115", "serious", "70", "female", "FR", "Rash", "recovered", "no"),
    ("C1", "20231231", "not serious", "30", "male", "DE", "Nausea", "fatal", "yes"),
    ("C2", "20240201", "SERIOUS", "17", "male", "FR", "Rash", "recovered", "YES"),
    ("C3", "20240230", "not serious", "17.5", None, "GB", "Rash", None, "no"),
    ("C4", "2024-03-05", "1", "0", "female", None, "Cough", "unknown", "1"),
    ("C5", "junk", " serious", "64", "Female", "IT", "Rash,Nausea", "recovered", "no"),
    ("C6", None, "serious", "64.5", "male", "CA", "Nausea", "fatal", "yes"),
    ("C7", "20240110", None, "120", "male", "ES", None, "unknown", None),
    ("C8", "20240111", "serious", "121", "female", "GB", "Cough", "recovered", "no"),
    (None, "20240112", "serious", "unk", None, "US", "Rash", "recovered", "no"),
    (None, "20240113", "serious", "40", "male", "US", "Nausea", "recovered", "yes"),
]


@pytest.fixture(scope="module")
def rows(spark):
    return table(
        spark, "icsr_rows", [dict(zip(SAMPLE_COLUMNS, row)) for row in SAMPLE_ROWS]
    ).repartition(3)


def index_facts_by_key(facts_df):
    facts_by_key = {}
    for key, _, subkey, label, count, text in collect_sorted_tuples(facts_df):
        facts_by_key.setdefault(subkey or key, {})[label] = text or count
    return facts_by_key


def test_keeps_first_row_per_case_in_sheet_order(rows):
    assert sorted(row.row_seq for row in get_first_rows(rows).collect()) == [
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
    ]


@pytest.mark.parametrize(
    ("analysis", "expected"),
    [
        (
            analyses.reporting_period,
            [
                (
                    date(2023, 12, 31),
                    date(2024, 3, 5),
                    "December 31, 2023",
                    "March 05, 2024",
                )
            ],
        ),
        (analyses.case_volume, [(9, 5, 4)]),
        (
            analyses.age_distribution,
            [(1, "65+", 3), (2, None, 3), (3, "18-64", 2), (4, "0-17", 1)],
        ),
        (
            analyses.sex_distribution,
            [(1, "female", 3), (2, "male", 3), (3, None, 2), (4, "Female", 1)],
        ),
        (
            analyses.top_countries,
            [(1, "FR", 2), (2, "GB", 2), (3, "CA", 1), (4, "ES", 1), (5, "IT", 1)],
        ),
        (
            analyses.outcome_distribution,
            [(1, "recovered", 6), (2, "fatal", 2), (3, "unknown", 2)],
        ),
        (
            analyses.top_reactions,
            [(1, "Rash", 4), (2, "Nausea", 3), (3, "Cough", 2), (4, "Rash,Nausea", 1)],
        ),
        (
            analyses.top_serious_reactions,
            [(1, "Rash", 3), (2, "Nausea", 2), (3, "Cough", 1)],
        ),
    ],
)
def test_analysis_returns_expected_rows(rows, analysis, expected):
    assert collect_sorted_tuples(analysis(clean_events(rows))) == expected


def test_column_names_are_normalized(rows):
    unnormalized_df = rows.toDF(
        *[f" {name.upper()}\t" for name in rows.columns]
    ).withColumn("a.b `c`", lit(1))
    assert index_facts_by_key(build_fact_table(unnormalized_df)) == index_facts_by_key(
        build_fact_table(rows)
    )


def test_rejects_column_names_that_collide_after_normalization(rows):
    with pytest.raises(ValueError, match="serious"):
        normalize_columns(rows.withColumn("Serious ", lit("no")))


def test_rejects_input_without_case_id_column(rows):
    with pytest.raises(ValueError, match=CASE_ID):
        clean_events(rows.drop(CASE_ID))


@pytest.mark.parametrize(
    "received", ["20240115", "DATE '2024-01-15'", "TIMESTAMP '2024-01-15 10:00:00.5'"]
)
def test_accepts_typed_columns(rows, received):
    typed_df = rows.withColumns({RECEIVED: expr(received), AGE: lit(64.5)})
    assert collect_sorted_tuples(
        clean_events(typed_df).select("received_on", "age_group").distinct()
    ) == [(date(2024, 1, 15), "65+")]


def test_empty_input_returns_zero_counts_and_unknown_dates(rows):
    facts = index_facts_by_key(build_fact_table(rows.limit(0)))
    assert set(facts.pop("serious_criteria").values()) == {0}
    assert facts == {
        "reporting_period": {"start_date": "Unknown", "end_date": "Unknown"},
        "case_volume": {"total_cases": 0, "serious_cases": 0, "non_serious_cases": 0},
        "age_groups": {"0-17": 0, "18-64": 0, "65+": 0},
        "serious_cases_count": {None: 0},
    }


def test_missing_column_differs_from_all_null_column(rows):
    columns = [RECEIVED, SERIOUS, AGE, SEX, OUTCOME, "seriousnessdeath"]
    null_column_facts = index_facts_by_key(
        build_fact_table(
            rows.withColumns(dict.fromkeys(columns, lit(None).cast("string")))
        )
    )
    missing_column_facts = index_facts_by_key(build_fact_table(rows.drop(*columns)))
    assert null_column_facts.pop("age_groups") == {
        None: 9,
        "0-17": 0,
        "18-64": 0,
        "65+": 0,
    }
    assert null_column_facts.pop("sex") == {None: 9}
    assert null_column_facts["serious_criteria"].pop("seriousnessdeath") == 0
    assert missing_column_facts == null_column_facts
    assert missing_column_facts["case_volume"] == {
        "total_cases": 9,
        "serious_cases": 0,
        "non_serious_cases": 9,
    }


def test_individual_analyses_skip_missing_columns(rows):
    events = clean_events(rows.drop(AGE, SEX, "seriousnessother"))
    assert (
        analyses.age_distribution(events).isEmpty()
        and analyses.sex_distribution(events).isEmpty()
    )
    assert collect_sorted_tuples(
        analyses.summarize_demographics(events).select("breakdown").distinct()
    ) == [("top_countries",)]
    assert [
        cases for *_, cases in collect_sorted_tuples(analyses.serious_criteria(events))
    ] == [2, 0, 0, 0, 0]


def test_read_rows_preserves_file_order_without_order_column(spark, tmp_path):
    arrow_table = make_arrow_table(
        "icsr_rows", [dict(zip(SAMPLE_COLUMNS, row)) for row in reversed(SAMPLE_ROWS)]
    )
    pq.write_table(
        arrow_table.drop_columns("row_seq"),
        tmp_path / "icsr_rows.parquet",
        row_group_size=2,
    )
    assert collect_sorted_tuples(
        analyses.case_volume(clean_events(read_rows(spark, str(tmp_path))))
    ) == [(9, 4, 5)]


def test_grouped_run_matches_separate_runs_including_null_group(rows):
    grouped_df = build_fact_table(rows, [SEX])
    for sex in ("male", None):
        group_filter = col(SEX).eqNullSafe(sex)
        assert collect_sorted_tuples(
            grouped_df.filter(group_filter).drop(SEX)
        ) == collect_sorted_tuples(build_fact_table(rows.filter(group_filter)))


def test_supports_count_specs_with_different_limits_in_one_run(rows):
    catalogue = {
        "leader": Analysis((CountSpec(ROWS, "reaction", top=1),)),
        "early_letters": Analysis(
            (CountSpec(CASES, "left(OccurCountry, 1)", top=3, in_label_order=True),)
        ),
        "flags": Analysis((CountSpec(CASES, "lower(serious)"),)),
    }
    assert index_facts_by_key(build_fact_table(rows, catalogue=catalogue)) == {
        "leader": {"Rash": 4},
        "early_letters": {"C": 1, "E": 1, "F": 2},
        "flags": {"serious": 5, " serious": 1, "1": 1, "not serious": 1, None: 1},
    }


def test_years_are_sorted_numerically(spark):
    rows = table(
        spark,
        "icsr_rows",
        [
            {"id": day, "receivedate": day}
            for day in ("20240115", "02240115", "09990115")
        ],
    )
    years_df = build_fact_table(rows, catalogue=TREND_ANALYSES).filter(
        "evidence_key = 'cases_by_year'"
    )
    assert collect_sorted_tuples(years_df.select("ord", "label")) == [
        (1, "224"),
        (2, "999"),
        (3, "2024"),
    ]


def test_null_seriousness_flag_counts_as_missing_not_conflicting(spark):
    flags_by_case = {
        "1": ["serious", None],
        "2": [None, "serious"],
        "3": ["serious", "not serious"],
    }
    rows = table(
        spark,
        "icsr_rows",
        [
            {"id": case_id, "serious": flag}
            for case_id in flags_by_case
            for flag in flags_by_case[case_id]
        ],
    )
    assert collect_sorted_tuples(
        count_case_conflicts(clean_events(rows)).filter("field = 'is_serious'")
    ) == [("is_serious", 3, 1, 1)]


def test_splits_reactions_by_leftmost_longest_match(spark):
    term_names = ["Rash", "Rash, recurrent", "recurrent,Rash", "RASH"]
    terms_df = table(
        spark,
        "reaction_terms",
        [{"term_name": name, "term_kind": "synonym"} for name in term_names],
    )
    rows = table(
        spark,
        "icsr_rows",
        [{"reaction": cell} for cell in ("rash, recurrent,Rash, ,xx ", " , ", None)],
    )
    assert collect_sorted_tuples(
        split_reactions(clean_events(rows), terms_df, "row_seq")
    ) == [
        (1, 1, "rash, recurrent", 2, "Rash, recurrent"),
        (1, 2, "Rash", 1, "Rash"),
        (1, 3, "xx", None, None),
    ]
