"""Numeric grounding checks: a text is *grounded* when its evidence packet supports every number in it."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    lit,
    size,
    sort_array,
    struct,
)

from casewright.functions.common import ColumnOrName, let, sorted_distinct
from casewright.functions.packets import evidence_numbers
from casewright.functions.text import number_tokens, strip_space

# These wrap the error message to form the placeholder for a section whose generation failed.
ERROR_PREFIX = "[Error generating content:"
ERROR_SUFFIX = "]"


def unsupported_numbers(
    text: ColumnOrName, packet: ColumnOrName, strict: bool = False
) -> Column:
    """Return the text's sorted, distinct numbers missing from the packet, compared as strings ('5' != '05')."""
    return sort_array(
        array_except(number_tokens(text, strict), evidence_numbers(packet, strict))
    )


def is_grounded(
    text: ColumnOrName, packet: ColumnOrName, strict: bool = False
) -> Column:
    """Check whether the packet supports every number in the text. A text without numbers is grounded."""
    return size(unsupported_numbers(text, packet, strict)) == 0


def evaluate(text: ColumnOrName, packet: ColumnOrName, strict: bool = False) -> Column:
    """Return the audit log struct: the grounding flag and three sorted number arrays. No field is null."""

    def build_result(number_arrays: Column) -> Column:
        text_numbers = number_arrays[0]
        packet_numbers = number_arrays[1]
        unsupported = array_except(text_numbers, packet_numbers)
        return struct(
            (size(unsupported) == 0).alias("is_grounded"),
            text_numbers.alias("text_numbers_found"),
            packet_numbers.alias("evidence_numbers_found"),
            unsupported.alias("unsupported_numbers"),
        )

    return let(
        array(
            sorted_distinct(number_tokens(text, strict)),
            evidence_numbers(packet, strict),
        ),
        build_result,
    )


def build_section_text(response: ColumnOrName, error: ColumnOrName) -> Column:
    """Return the error placeholder if the model call failed, otherwise its whitespace-stripped response."""
    return coalesce(
        concat(lit(ERROR_PREFIX + " "), error, lit(ERROR_SUFFIX)), strip_space(response)
    )


def is_failed_draft(text: ColumnOrName) -> Column:
    """Check whether a draft is null, empty or an error placeholder."""
    text = coalesce(text, lit(""))
    return (text == "") | text.startswith(ERROR_PREFIX)
