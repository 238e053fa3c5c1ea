"""Evidence routing: each report section receives only the facts listed in its spec."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    flatten,
    format_string,
    lit,
    map_from_arrays,
    nvl,
    posexplode,
    posexplode_outer,
    transform,
    try_element_at,
    when,
)

from casewright.columns import MISSING_COLUMNS
from casewright.functions.common import typed_literal
from casewright.functions.packets import json_string
from casewright.operators.facts import STANDARD_ANALYSES, Analysis, Catalogue
from casewright.operators.joins import null_safe_join, skew_join

# Placeholders used in evidence packets for unknown evidence keys and null labels.
UNKNOWN_KEY_WARNING = "Warning: Key %s not found in deterministic analyzer."
NULL_LABEL = "NaN"


def explode_spec_sections(specs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per spec section. With ``keep_empty``, a spec without sections gets one row with null section fields."""
    explode = posexplode_outer if keep_empty else posexplode
    return specs.select("*", explode("sections").alias("place", "section")).selectExpr(
        "report_id",
        "title AS report_title",
        "system_prompt",
        "place + 1 AS section_ord",
        "section.id AS section_id",
        "section.title AS section_title",
        "section.evidence_keys",
        "section.instructions",
    )


def expand_requests(
    requests: DataFrame, specs: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Return a run's work items, one row per request and spec section, joined on an exact ``report_id`` match."""
    return skew_join(requests, explode_spec_sections(specs, keep_empty), ["report_id"])


def filter_with_spec(requests: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the requests whose ``report_id`` matches a spec."""
    return skew_join(requests, specs.select("report_id"), ["report_id"], "left_semi")


def without_spec(requests: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the requests whose ``report_id`` matches no spec, with ``reason`` set to 'unknown_report'."""
    unmatched = skew_join(
        requests, specs.select("report_id"), ["report_id"], "left_anti"
    )
    return unmatched.withColumn("reason", lit("unknown_report"))


def _is_known_key(key_column: str, catalogue: Catalogue) -> Column:
    return array_contains(
        typed_literal(list(catalogue), "array<string>"), col(key_column)
    )


def get_referenced_analyses(specs: DataFrame, catalogue: Catalogue) -> set[str]:
    """Return the catalogue keys referenced by at least one spec. Other analyses can be skipped."""
    keys = specs.select(F.explode(flatten("sections.evidence_keys")).alias("key"))
    return set(
        keys.filter(_is_known_key("key", catalogue)).agg(collect_set("key")).first()[0]
    )


def explode_section_keys(sections: DataFrame) -> DataFrame:
    """Return one row per section and distinct ``evidence_key``, with ``key_ord`` in order of first occurrence."""
    keys = sections.select(
        "*",
        posexplode(array_distinct("evidence_keys")).alias("key_ord", "evidence_key"),
    )
    return keys.withColumn("key_ord", col("key_ord") + 1).drop("evidence_keys")


def find_unknown_keys(
    sections: DataFrame, catalogue: Catalogue = STANDARD_ANALYSES
) -> DataFrame:
    """Return the section keys missing from the catalogue, each with its placeholder ``warning``."""
    unknown_keys = explode_section_keys(sections).filter(
        ~_is_known_key("evidence_key", catalogue)
    )
    return unknown_keys.withColumn(
        "warning", format_string(UNKNOWN_KEY_WARNING, "evidence_key")
    )


def join_facts_to_sections(
    sections: DataFrame,
    facts: DataFrame,
    by: Sequence[str],
    catalogue: Catalogue = STANDARD_ANALYSES,
) -> DataFrame:
    """Return one row per section, key and fact. A key without facts gets one row with ``ord`` 0 and a warning if unknown.

    ``sections`` should be unique per scope and section; duplicate requests are handled downstream.
    """
    joined = null_safe_join(
        explode_section_keys(sections), facts, [*by, "evidence_key"], "left"
    )
    warning = when(
        ~_is_known_key("evidence_key", catalogue),
        format_string(UNKNOWN_KEY_WARNING, "evidence_key"),
    )
    return joined.withColumns(
        {"ord": coalesce("ord", lit(0)), "value_str": coalesce(warning, "value_str")}
    )


def _json_members(
    facts: DataFrame, by: Sequence[str], catalogue: Catalogue
) -> DataFrame:
    """Build ``members`` for each scope: a map from 'key' or 'key/subkey' to its facts serialized as JSON."""
    value = coalesce(col("value_long").cast("string"), json_string("value_str"))
    labelled_value = concat_ws(
        ":", json_string(coalesce("label", lit(NULL_LABEL))), value
    )
    is_scalar = _is_known_key(
        "evidence_key",
        {key: analysis for key, analysis in catalogue.items() if analysis.bare},
    )
    members = facts.select(
        *by,
        concat_ws("/", "evidence_key", "subkey").alias("place"),
        "ord",
        when(is_scalar, value).otherwise(labelled_value).alias("member"),
    )
    return (
        members.groupBy(*by, "place")
        .agg(expr("listagg(member, ',') WITHIN GROUP (ORDER BY ord) AS listed"))
        .groupBy(*by)
        .agg(expr("map_from_entries(collect_list((place, listed))) AS members"))
    )


def _analysis_json(
    key: str, analysis: Analysis, tracks_missing_columns: bool
) -> Column:
    if analysis.subkeys:
        paths = [f"{key}/{subkey}" for subkey in analysis.subkeys]
        names = [
            json.dumps(subkey, ensure_ascii=False).replace("%", "%%")
            for subkey in analysis.subkeys
        ]
        template = "{" + ",".join(name + ":{%s}" for name in names) + "}"
    else:
        paths, template = [key], "%s" if analysis.bare else "{%s}"
    default = lit("0" if analysis.bare else "")
    value = format_string(
        template,
        *[nvl(try_element_at("members", lit(path)), default) for path in paths],
    )
    if analysis.needs and tracks_missing_columns:
        return when(array_contains(MISSING_COLUMNS, analysis.needs), "{}").otherwise(
            value
        )
    return value


def with_evidence_packets(
    sections: DataFrame,
    facts: DataFrame,
    by: Sequence[str],
    catalogue: Catalogue = STANDARD_ANALYSES,
) -> DataFrame:
    """Add ``evidence_packet``, the section's facts as compact JSON with keys in spec order.

    Also adds ``evidence``, a map from every catalogue key to its JSON value for the scope. ``sections``
    should be unique per scope and section; duplicate requests are handled downstream.
    """
    tracks_missing_columns = MISSING_COLUMNS in sections.columns
    values = [
        _analysis_json(key, analysis, tracks_missing_columns)
        for key, analysis in catalogue.items()
    ]
    evidence = map_from_arrays(
        typed_literal(list(catalogue), "array<string>"),
        array(*values).cast("array<string>"),
    )

    def format_member(key: Column) -> Column:
        warning = json_string(format_string(UNKNOWN_KEY_WARNING, key))
        return concat_ws(
            ":", json_string(key), coalesce(try_element_at("evidence", key), warning)
        )

    packet = format_string(
        "{%s}",
        array_join(transform(array_distinct("evidence_keys"), format_member), ","),
    )
    joined = null_safe_join(sections, _json_members(facts, by, catalogue), by, "left")
    return (
        joined.withColumn("evidence", evidence)
        .withColumn("evidence_packet", packet)
        .drop("members")
    )
