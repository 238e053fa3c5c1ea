"""Tests for the draft validation checks, using hand-computed expected results."""

from casewright.operators import claims, grounding, judging, tracing
from tests.builders import table, collect_sorted_tuples

CASE_VOLUME_JSON = '"case_volume":{"total_cases":8,"serious_cases":4}'


def make_drafts_df(spark, *texts_and_packets):
    return table(
        spark,
        "draft_sections",
        [{"text": text, "packet": packet} for text, packet in texts_and_packets],
    )


def test_extracts_numbers_from_deeply_nested_and_large_packets(spark):
    long_number, long_key = "9" * 5_000, "k" * 100_000
    extra_fields = [
        '"deep":' + "[" * 5_000 + "7" + "]" * 5_000,
        f'"long":{long_number},"n":7',
        f'"{long_key}":7',
    ]
    drafts_df = make_drafts_df(
        spark,
        *[
            ("7 cases, 50%.", f"{{{fields},{CASE_VOLUME_JSON}}}")
            for fields in extra_fields
        ],
    )
    expected_numbers = [
        (draft_id, number) for draft_id in (1, 2, 3) for number in "478"
    ]
    assert collect_sorted_tuples(
        grounding.extract_supported_numbers(drafts_df)
    ) == sorted([*expected_numbers, (2, long_number)])
    assert (
        collect_sorted_tuples(
            grounding.with_evaluation(drafts_df).select(
                "evaluation.unsupported_numbers"
            )
        )
        == [(["50"],)] * 3
    )
    assert (
        collect_sorted_tuples(claims.check_percentages(drafts_df).drop("draft_id"))
        == [(2, "50", "derived")] * 3
    )
    sources_df = (
        tracing.trace_sentences(drafts_df)
        .filter("token = '7'")
        .select("draft_id", "sources")
    )
    assert collect_sorted_tuples(sources_df) == [
        (1, "deep" + "/0" * 5_000),
        (2, "n"),
        (3, long_key),
    ]


def test_percentage_checks_are_exact_at_arbitrary_precision(spark):
    draft_text = (
        "67% 66.7% 66.6% 66.666666666667% 66.666666666666% 66."
        + "6" * 40
        + "7% 66."
        + "6" * 41
        + "% ٦٧%"
    )
    packets = [
        f'{{"case_volume":{{"total_cases":3{"0" * zeros},"n":2{"0" * zeros}}}}}'
        for zeros in (0, 13, 5_000)
    ]
    verdicts = collect_sorted_tuples(
        claims.check_percentages(
            make_drafts_df(spark, *[(draft_text, packet) for packet in packets])
        )
    )
    expected = [
        "derived",
        "derived",
        "wrong",
        "derived",
        "wrong",
        "derived",
        "wrong",
        "wrong",
    ]
    assert [verdict for *_, verdict in verdicts] == expected * 3


def test_detects_each_fault_type_without_false_positives(spark):
    packet = f'{{{CASE_VOLUME_JSON},"dose":1234.56,"top_reactions":{{"Rash":3}}}}'
    expected = {
        "50% were serious.": [],
        "50% were serious, and 50 patients died.": ["invented_number"],
        "The dose was 1234.56 mg.": [],
        "There were 99999 events.": ["invented_long_number"],
        "51% were serious.": ["invented_number", "wrong_percentage"],
        "Rash: 4.": ["misattributed"],
        "Rash and nausea were reported.": ["unsupported_term"],
        "": ["failed"],
    }
    terms = [
        {"term_name": name, "term_kind": "preferred"} for name in ("Rash", "Nausea")
    ]
    drafts_df = make_drafts_df(
        spark, *[(text, packet) for text in expected], ("Nausea: 9.", "{")
    )
    faults = (
        judging.find_faults(drafts_df, table(spark, "reaction_terms", terms))
        .orderBy("draft_id")
        .collect()
    )
    assert [[name for name in judging.FAULTS if row[name]] for row in faults] == [
        *expected.values(),
        ["bad_packet"],
    ]


def test_omitted_facts_are_positive_integers_missing_from_draft_text(spark):
    packet = '{"a":1024,"b":[5,{"c":5}],"a":6,"k7":"8","zero":0,"less":-2,"real":3.0}'
    drafts_df = make_drafts_df(
        spark,
        ("1,024 and 6", packet),
        ("1024, 5, 6", packet),
        ("9", "[9"),
        ("", packet),
    )
    omitted = collect_sorted_tuples(tracing.find_omitted_facts(drafts_df))
    assert omitted == [
        (1, 4, 2, "b/0; b/1/c", 0.5),
        (2, 4, 0, "", 1),
        (3, 0, 0, "", None),
    ]
