"""Offline, template-based text generation from an evidence packet. The output is grounded by construction.

The text includes every packet value and no other digits. Counts are formatted with thousands separators because
the grounding check does not match long digit sequences without them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    concat_ws,
    format_number,
    format_string,
    lit,
    regexp_replace,
    split,
    transform,
    try_element_at,
    when,
    zip_with,
)

from casewright.functions.common import ColumnOrName, typed_literal
from casewright.functions.packets import INTEGER_PATTERN, JSON_STRING, leading_string
from casewright.functions.text import matches

# Templates keyed by field path in the packet; {} is the value placeholder. Templates must not contain digits.
FIELD_TEMPLATES = {
    "/reporting_period": "Reporting period: {}.",
    "/reporting_period/start_date": "first receipt {}",
    "/reporting_period/end_date": "last receipt {}",
    "/case_volume": "Cases received: {}.",
    "/case_volume/total_cases": "{} in total",
    "/case_volume/serious_cases": "{} serious",
    "/case_volume/non_serious_cases": "{} non-serious",
    "/demographics": "Cases {}.",
    "/demographics/age_groups": "by age group: {}",
    "/demographics/age_groups/NaN": "no usable age ({})",
    "/demographics/sex": "by sex: {}",
    "/demographics/sex/NaN": "not stated ({})",
    "/demographics/top_countries": "by leading country: {}",
    "/top_reactions": "Most reported reactions: {}.",
    "/top_serious_reactions": "Most reported serious reactions: {}.",
    "/outcomes": "Reaction outcomes: {}.",
    "/outcomes/outcomes": "{}",
    "/serious_cases_count": "The number of serious cases was {}.",
    "/serious_criteria": "Cases by seriousness criterion: {}.",
    "/serious_criteria/seriousnessdeath": "death ({})",
    "/serious_criteria/seriousnesslifethreatening": "threat to life ({})",
    "/serious_criteria/seriousnesshospitalization": "hospital stay ({})",
    "/serious_criteria/seriousnessdisabling": "disability ({})",
    "/serious_criteria/seriousnesscongenitalanomali": "congenital anomaly ({})",
    "/serious_criteria/seriousnessother": "other grounds ({})",
    "/fifteen_day_alerts": "Serious cases by the timing of their expedited report: {}.",
    "/monthly_case_trend": "Cases by month of receipt: {}.",
    "/emerging_reactions": "Reactions that rose most against the year before, with the increase: {}.",
    "/organ_class_tabulation": "Reactions by organ class: {}.",
}
NO_ENTRIES_TEXT = "none recorded"
NO_EVIDENCE_TEXT = "No figures were requested for this section."

# Nesting levels: evidence key, subkey, label.
MAX_PACKET_DEPTH = 3

# Matches a line break in a label that would create a Markdown heading: before '#', or a line of only '=' or only '-'.
HEADING_BREAK_PATTERN = r"[\r\n](?=\s*(?:#|(?:=+|-+)[^\S\r\n]*(?![^\r\n])))"


def _member_pattern(depth: int) -> str:
    """Build a regex matching a JSON object member at the given packet depth. Group 1 captures its value."""
    nested = ""
    for _ in range(MAX_PACKET_DEPTH - depth):
        nested = rf'|\{{(?:[^"{{}}]++|{JSON_STRING}{nested})*+\}}'
    return rf'{JSON_STRING}:\s*+({JSON_STRING}|[^",{{}}]++{nested})'


def _describe_value(value: Column, path: Column, depth: int) -> Column:
    formatted_count = format_number(value.try_cast("decimal(38, 0)"), 0)
    description = when(value.startswith('"'), leading_string(value)).when(
        value.rlike(INTEGER_PATTERN), formatted_count
    )
    if depth < MAX_PACKET_DEPTH:
        separator = when(value.endswith("}}"), "; ").otherwise(", ")
        members = call_function(
            "array_join", _describe_members(value, path, depth + 1), separator
        )
        description = description.when(value == "{}", NO_ENTRIES_TEXT).when(
            value.startswith("{"), members
        )
    return coalesce(description, value)


def _describe_members(
    json_object: ColumnOrName, parent_path: Column, depth: int
) -> Column:
    def describe_member(key: Column, json_value: Column) -> Column:
        path = concat_ws("/", parent_path, key)
        template_parts = split(
            try_element_at(typed_literal(FIELD_TEMPLATES, "map<string, string>"), path),
            r"\{\}",
        )
        prefix, suffix = ("Under “%s”: ", "") if depth == 1 else ("“%s” (", ")")
        parts = coalesce(template_parts, array(format_string(prefix, key), lit(suffix)))
        return call_function(
            "array_join", parts, _describe_value(json_value, path, depth)
        )

    keys = transform(matches(json_object, _member_pattern(depth)), leading_string)
    return zip_with(
        keys, matches(json_object, _member_pattern(depth), 1), describe_member
    )


def narrate(packet: ColumnOrName) -> Column:
    """Generate one sentence per evidence key. The result is never null or empty and has no Markdown headings."""
    text = array_join(_describe_members(packet, lit(""), 1), " ")
    return regexp_replace(
        regexp_replace(text, f"(?U){HEADING_BREAK_PATTERN}", " "),
        r"\A\z",
        NO_EVIDENCE_TEXT,
    )
