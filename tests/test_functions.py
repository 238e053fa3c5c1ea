"""Tests for column expressions, using explicit examples and randomly generated strings."""

import json
import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from casewright.functions import fields, grounding, narration, packets, text
from tests.brute_force import text as check
from tests.builders import make_string_df


def apply_column_function(spark, function, *arguments):
    column_names = [f"argument_{index}" for index in range(len(arguments))]
    return [
        row[0]
        for row in make_string_df(spark, **dict(zip(column_names, arguments)))
        .select(function(*column_names))
        .collect()
    ]


def assert_function_outputs(spark, function, expected):
    assert (
        dict(zip(expected, apply_column_function(spark, function, list(expected))))
        == expected
    )


def generate_random_strings(fragments, count=3_000):
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(count)]


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid = dict.fromkeys(
        ["20240229", "2024-02-29", "2024-02-29 23:59:59"], date(2024, 2, 29)
    )
    invalid = [
        "20230229",
        "202401",
        "2024-3-7",
        " 20240115",
        "20240115\n",
        "2024-01-15 24:00:00",
        "00000101",
        "",
        None,
    ]
    assert_function_outputs(spark, fields.parse_date, valid | dict.fromkeys(invalid))


def test_parse_age_accepts_only_finite_decimal_numbers(spark):
    valid = {".5": 0.5, "5.": 5.0, "1e2": 100.0, " +30 ": 30.0, "-3": -3.0}
    invalid = ["45d", "4,5", "NaN", "Infinity", "1e999", "0x10", "٤٥", ".", "", None]
    assert_function_outputs(spark, fields.parse_age, valid | dict.fromkeys(invalid))


def test_age_band_upper_bounds_are_inclusive(spark):
    expected = {
        "0": None,
        ".1": "0-17",
        "17": "0-17",
        "17.5": "18-64",
        "64": "18-64",
        "120": "65+",
        "121": None,
    }
    assert_function_outputs(
        spark, lambda age: fields.age_band(fields.parse_age(age)), expected
    )


def test_age_band_accepts_custom_bands(spark):
    bands = [("infant", -1, 1)]
    assert_function_outputs(
        spark,
        lambda age: fields.age_band(fields.parse_age(age), bands),
        {"0": "infant", "2": None},
    )


def test_format_report_date(spark):
    expected = {"20240105": "January 05, 2024", "junk": "Unknown"}
    assert_function_outputs(
        spark,
        lambda column: fields.format_report_date(fields.parse_date(column)),
        expected,
    )


def test_number_tokens(spark):
    expected = {
        "1,024 cases": ["1024"],
        "1024 cases": [],
        "65.5%": ["65.5"],
        "1234.56": ["56"],
        "47.107214649s": ["47"],
        "47s": [],
        "-5 or .5": ["5", "5"],
        "0-17, 18-64, 65+": ["0", "17", "18", "64", "65"],
        "January 01, 1970": ["01"],
        "12,34,567": ["12", "34567"],
        "1.2.3": ["1.2", "3"],
        "COVID-19, B12": ["19"],
        "é5 5²": [],
        "٣": ["٣"],
        None: [],
    }
    assert_function_outputs(spark, text.number_tokens, expected)


@pytest.mark.parametrize("strict", [False, True])
def test_number_tokens_match_python_regex(spark, strict):
    texts = generate_random_strings(
        ["1", "23", "456", ",", ".", " ", "a", "_", "é", "²", "٣", "́", "𝟗", "‿", "-"]
    )
    expected = [
        check.extract_number_tokens(
            value,
            check.STRICT_NUMBER_PATTERN if strict else check.STANDARD_NUMBER_PATTERN,
        )
        for value in texts
    ]
    assert (
        apply_column_function(
            spark, lambda column: text.number_tokens(column, strict), texts
        )
        == expected
    )


def test_evidence_numbers_match_reference_json_parser(spark):
    # Most of the generated JSON is intentionally malformed.
    fragments = [
        "[",
        "]",
        "{",
        "}",
        ",",
        '"7":',
        '"a\\"8"',
        "1",
        "-2.50",
        "3e1",
        "null",
        " ",
        "'",
        '"',
        "\\",
        "\n",
        "0",
    ]
    samples = [
        template % body
        for body in generate_random_strings(fragments)
        for template in ("%s", "[%s]", '{"k":"%s"}')
    ]
    expected = [sorted(check.get_supporting_paths(sample)) for sample in samples]
    assert sum(map(bool, expected)) > 300
    assert apply_column_function(spark, packets.evidence_numbers, samples) == expected


def test_is_json_matches_reference_parser_on_deeply_nested_input(spark):
    # Mostly malformed JSON by design. Nesting exceeds Spark's parser limit, so only the grammar check determines validity.
    fragments = [
        "[",
        "]",
        "{",
        "}",
        ",",
        '"k":',
        ":",
        '"\\u00e9"',
        '"\\x"',
        "1",
        "-0.5e+2",
        "true",
        " ",
        '"',
        "[]",
        "{}",
    ]
    bodies = [
        template % body
        for body in generate_random_strings(fragments, 1_500)
        for template in ("%s", "[%s]", '{"k":%s}')
    ]
    expected = [
        check.parse_packet("[" * 30 + body + "]" * 30) is not None for body in bodies
    ]
    assert sum(expected) > 300
    assert (
        apply_column_function(
            spark,
            packets.is_json,
            ["[" * 1_001 + body + "]" * 1_001 for body in bodies],
        )
        == expected
    )


def test_grounding_does_not_truncate_long_texts_or_packets(spark):
    long_text = 'word 1 \\ " ' * 100_000 + "and 777"
    (result,) = apply_column_function(
        spark,
        grounding.evaluate,
        [long_text + " 888"],
        [json.dumps({"note": long_text})],
    )
    assert result.unsupported_numbers == ["888"]


def test_grounding_flags_unsupported_numbers(spark):
    examples = [
        ("1,024 cases", {"total_cases": 1024}, []),
        ("99,999 events", {"total_cases": 1024}, ["99999"]),
        ("99999 events", {"total_cases": 1024}, []),
        ("675 aged 65 or over (65.9%)", {"age_groups": {"65+": 675}}, ["65.9"]),
        ("since January 5, 2024", {"start_date": "January 05, 2024"}, ["5"]),
        ("22 cases", {"n": 22.0}, ["22"]),
        ("a change of -5", {"delta": -5}, ["5"]),
        ("Rash 3, Nausea 4", {"Rash": 4, "Nausea": 3}, []),
        ("1 of 2,000 in 8 days", {"a": [1, {"b": 'said "2,000"\n8'}], "c": None}, []),
        ("1 case", {"flag": True}, ["1"]),
        (
            "[Error generating content: 429, limit 20, model-3.5, retry in 47.1072s]",
            {},
            ["20", "3.5", "429", "47"],
        ),
        (None, {}, []),
    ]
    texts, evidence, expected = zip(*examples)
    results = apply_column_function(
        spark, grounding.evaluate, texts, [json.dumps(packet) for packet in evidence]
    )
    assert [result.unsupported_numbers for result in results] == list(expected)
    assert [result.is_grounded for result in results] == [
        not numbers for numbers in expected
    ]


def test_json_string_round_trip(spark):
    values = generate_random_strings(
        ['"', "\\", "[", "]", "\n", "\x01", "/", "é", "💊", " "], 500
    )
    assert [
        json.loads(encoded)
        for encoded in apply_column_function(spark, packets.json_string, values)
    ] == values


def test_strip_space_handles_unicode_whitespace(spark):
    assert_function_outputs(
        spark,
        text.strip_space,
        {"\xa0\t a  b　\n": "a  b", " \n": "", "​x": "​x", None: None},
    )


def test_narrate_renders_packet_as_sentences(spark):
    packet = {
        "case_volume": {"total_cases": 1234567, "serious_cases": 0},
        "top_reactions": {"Type 2": 1000},
    }
    packet |= {"demographics": {"sex": {"male": 2, "NaN": 1}, "top_countries": {}}}
    packet |= {"outcomes": {"outcomes": {}}, "lab_24": "12345"}
    assert apply_column_function(
        spark, narration.narrate, [json.dumps(packet), "{}"]
    ) == [
        "Cases received: 1,234,567 in total, 0 serious. Most reported reactions: “Type 2” (1,000). "
        "Cases by sex: “male” (2), not stated (1); by leading country: none recorded. "
        "Reaction outcomes: none recorded. Under “lab_24”: 12345",
        narration.NO_EVIDENCE_TEXT,
    ]


def test_narrate_output_is_grounded_for_arbitrary_labels(spark):
    labels = generate_random_strings(
        ["1", "234", ",", ".", " ", "a", "_", '"', "{}", "%s", "\n", "#"], 1_000
    )
    samples = [
        json.dumps({"top_reactions": {label: 7 * index}, label: label})
        for index, label in enumerate(labels)
    ]
    drafts_df = make_string_df(spark, packet=samples).withColumn(
        "text", narration.narrate("packet")
    )
    assert drafts_df.filter(
        ~grounding.is_grounded("text", "packet") | col("text").rlike(r"(?m)^\s*#")
    ).isEmpty()


def test_narrate_replaces_only_newlines_that_create_markdown_headings(spark):
    expected_labels = {
        "Rash\n- severe": "Rash\n- severe",
        "a\n== b": "a\n== b",
        "a\n--\nb": "a --\nb",
        "a\n\n # b": "a   # b",
    }
    expected_labels |= {"x" * 100_000: "x" * 100_000}
    texts = apply_column_function(
        spark,
        narration.narrate,
        [json.dumps({"top_reactions": {label: 1}}) for label in expected_labels],
    )
    assert texts == [
        f"Most reported reactions: “{label}” (1)." for label in expected_labels.values()
    ]
