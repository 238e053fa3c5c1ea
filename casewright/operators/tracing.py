"""Trace numbers in generated text to JSON paths in the evidence packet, and find facts that the text omits."""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    arrow_udf,
    col,
    explode,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from casewright.functions.common import sorted_distinct, with_column_evaluated_once
from casewright.functions.grounding import is_failed_draft
from casewright.functions.packets import is_json
from casewright.functions.text import number_tokens, split_sentences

JSON_LOCATIONS_TYPE = "array<struct<path: string, text: string, is_number: boolean>>"
JSON_TOKEN = re.compile(
    r'("[^"\\]*(?:\\.[^"\\]*)*")\s*(:?)|(-?\d[\d.eE+-]*)|([\[\]{},])'
)
DIGIT = re.compile(r"\d")
LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def _iter_tokens_with_digits(packet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(path, text, is_number)`` for each key, string or number containing a digit. Requires valid JSON."""
    path = []
    for string, colon, number, delimiter in JSON_TOKEN.findall(packet):
        if delimiter in ("[", "{"):
            path.append(0 if delimiter == "[" else "")
        elif delimiter in ("]", "}"):
            path.pop()
        elif delimiter:
            path[-1] = path[-1] + 1 if isinstance(path[-1], int) else ""
        else:
            text = number or (
                LONE_SURROGATE.sub("?", json.loads(string))
                if "\\" in string
                else string[1:-1]
            )
            if colon:
                path[-1] = text
            if DIGIT.search(text):
                yield "/".join(map(str, path)), text, bool(number)


def _places(packet_col: str) -> Column:
    """Extract the JSON tokens containing a digit, with their paths. Uses a Python UDF because paths need a stack."""

    @arrow_udf(JSON_LOCATIONS_TYPE)
    def extract_json_locations(packets: pa.Array) -> pa.Array:
        location_type = pa.struct(
            {"path": pa.string(), "text": pa.string(), "is_number": pa.bool_()}
        )
        return pa.array(
            [
                list(_iter_tokens_with_digits(text or ""))
                for text in packets.to_pylist()
            ],
            pa.list_(location_type),
        )

    return extract_json_locations(when(is_json(packet_col), col(packet_col)))


def trace_sentences(drafts: DataFrame) -> DataFrame:
    """Return one row per sentence and distinct number in it, with the ``sources`` that support the number.

    Each source is a JSON path in the evidence packet, such as ``demographics/age_groups/65+``. Does not shuffle.
    """

    def tokenize_location(location: Column) -> Column:
        tokens = when(location["is_number"], array(location["text"])).otherwise(
            number_tokens(location["text"])
        )
        return struct(location["path"].alias("path"), tokens.alias("tokens"))

    parsed_drafts = drafts.withColumn("found", _places("evidence_packet"))
    paths = sorted_distinct(
        F.filter("places", lambda loc: array_contains(loc["tokens"], col("token")))[
            "path"
        ]
    )
    return (
        with_column_evaluated_once(
            parsed_drafts, "places", transform("found", tokenize_location)
        )
        .select(
            "draft_id",
            "places",
            posexplode(split_sentences("generated_text")).alias("place", "sentence"),
        )
        .withColumn("token", explode(array_distinct(number_tokens("sentence"))))
        .withColumn("paths", paths)
        .selectExpr(
            "draft_id",
            "place + 1 AS sentence_ord",
            "sentence",
            "token",
            "size(paths) > 0 AS supported",
            "array_join(paths, '; ') AS sources",
        )
    )


def find_omitted_facts(drafts: DataFrame, *columns: str) -> DataFrame:
    """For each non-failed draft, count the packet's ``facts`` and those ``omitted`` from the text, listing their paths.

    A fact is a positive JSON integer. It is covered if that number appears anywhere in the text, with or without
    thousands separators. ``coverage`` is the fraction covered, or null if there are no facts. Does not shuffle.
    """
    parsed_drafts = drafts.filter(~is_failed_draft("generated_text")).withColumn(
        "found", _places("evidence_packet")
    )
    facts = F.filter(
        "found", lambda loc: loc["is_number"] & loc["text"].rlike(r"\A[1-9]\d*+\z")
    )
    omitted_values = array_except(
        "counts.text", number_tokens("generated_text", strict=True)
    )
    compared = with_column_evaluated_once(
        with_column_evaluated_once(parsed_drafts, "counts", facts),
        "unstated",
        omitted_values,
    )
    omitted_facts = F.filter(
        "counts", lambda loc: array_contains("unstated", loc["text"])
    )
    return compared.withColumn("left_out", omitted_facts).select(
        "draft_id",
        *columns,
        size("counts").cast("long").alias("facts"),
        size("left_out").cast("long").alias("omitted"),
        array_join(sorted_distinct("left_out.path"), "; ").alias("omitted_paths"),
        try_divide(size("counts") - size("left_out"), size("counts")).alias("coverage"),
    )
