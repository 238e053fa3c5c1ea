"""Read and write evidence packets.

Packets are kept as JSON strings. Parsing them into typed values would lose the key order and number formatting
that the checks depend on (``22`` differs from ``22.0``). Scanning for literals also handles any nesting depth
without recursion and puts no limit on key or number length. Null or invalid JSON is treated as empty.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    concat,
    from_json,
    get,
    json_array_length,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    struct,
    substr,
    to_json,
    transform,
    translate,
    when,
)

from casewright.functions.common import (
    ColumnOrName,
    as_column,
    empty_string_array,
    sorted_distinct,
)
from casewright.functions.text import matches, number_tokens

JSON_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
JSON_STRING = f'"{JSON_STRING_BODY}"'
JSON_NUMBER = r"-?\d[\d.eE+-]*+"
# Rejects single quotes outside strings, and control characters or escaped single quotes inside them.
STRICT_QUOTING_PATTERN = (
    r"""\A[^"']*+(?:"[^"\\\x00-\x1f]*+(?:\\[^'][^"\\\x00-\x1f]*+)*+"[^"']*+)*+\z"""
)
INTEGER_PATTERN = r"\A-?\d+\z"

# JSON literals exactly as defined by RFC 8259.
VALID_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
VALID_JSON_SCALAR = (
    r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|true|false|null"
)
# A skeleton replaces strings with "" and other literals with 0. A leaf is a value plus its adjacent brackets.
SKELETON_LEAF = r'(?:\[(?!\])|\{"":)*+(?:""|0|\[\]|\{\})[\]}]*+'
SKELETON_PATTERN = rf'\A{SKELETON_LEAF}(?:,(?:"":)?+{SKELETON_LEAF})*+\z'


def json_string(text: ColumnOrName) -> Column:
    """Encode the text as a quoted JSON string."""
    return btrim(to_json(array(text)), lit("[]"))


def _is_parsable_json(packet: Column) -> Column:
    """Validate JSON on a fast path, for values within the parser's depth and length limits.

    Spark's parser accepts single quotes and raw control characters, so a regex rejects those. It also stops at the
    first balancing closing bracket, so the value must parse as exactly one element in two different wrapper arrays.
    """
    wrapped_length = json_array_length(concat(lit("["), packet, lit("]")))
    padded_length = json_array_length(concat(lit("["), packet, lit(",0]")))
    return (
        wrapped_length.eqNullSafe(1)
        & padded_length.eqNullSafe(2)
        & packet.rlike(STRICT_QUOTING_PATTERN)
    )


def _matches_json_grammar(packet: Column) -> Column:
    """Validate JSON of any depth and length, using regexes for local syntax and a stack for bracket matching.

    Each comma is rewritten to close and reopen its container, which verifies the container type (object or array).
    """
    skeleton = regexp_replace(
        regexp_replace(packet, VALID_JSON_STRING, '""'), VALID_JSON_SCALAR, "0"
    )
    skeleton = translate(skeleton, " \t\r\n", "")
    commas_replaced = replace(
        replace(skeleton, lit(',"":'), lit("}{")), lit(","), lit("][")
    )

    def update_stack(stack: Column, run: Column) -> Column:
        pushed = concat(reverse(translate(run, "[{", "]}")), stack)
        return when(run.rlike(r"\A[\[{]"), pushed).when(
            stack.startswith(run), substr(stack, length(run) + 1)
        )

    bracket_runs = matches(translate(commas_replaced, '":0', ""), r"[\[{]++|[\]}]++")
    return skeleton.rlike(SKELETON_PATTERN) & aggregate(
        bracket_runs, lit(""), update_stack
    ).eqNullSafe("")


def is_json(packet: ColumnOrName) -> Column:
    """Check whether the text is exactly one well-formed JSON value."""
    packet = as_column(packet)
    return packet.isNotNull() & (
        _is_parsable_json(packet) | _matches_json_grammar(packet)
    )


def _empty_unless_json(packet: ColumnOrName, strings: Column) -> Column:
    return when(is_json(packet), strings).otherwise(empty_string_array())


def _extract_captures(packet: ColumnOrName, pattern: str) -> Column:
    return array_remove(matches(packet, pattern, 1), "")


def _decode_json_strings(literals: Column) -> Column:
    json_array = concat(lit("["), array_join(literals, ","), lit("]"))
    return from_json(json_array, "array<string>", {"maxStringLen": str(2**31 - 1)})


def leading_string(json_text: Column) -> Column:
    """Decode the first string in a JSON fragment, such as an object member's key."""
    return get(
        _decode_json_strings(array(regexp_extract(json_text, JSON_STRING, 0))), 0
    )


def _strings(packet: ColumnOrName) -> Column:
    return _decode_json_strings(matches(packet, JSON_STRING))


def _extract_json_numbers(packet: ColumnOrName) -> Column:
    return _extract_captures(packet, f"{JSON_STRING}|({JSON_NUMBER})")


def extract_packet_keys(packet: ColumnOrName) -> Column:
    """Extract the packet's decoded keys at every nesting level."""
    return _empty_unless_json(
        packet,
        _decode_json_strings(
            _extract_captures(packet, rf"({JSON_STRING})\s*+:|{JSON_STRING}")
        ),
    )


def extract_packet_integers(packet: ColumnOrName) -> Column:
    """Extract the packet's distinct JSON integers (no fraction or exponent), preserving their formatting."""
    return _empty_unless_json(
        packet,
        F.filter(
            array_distinct(_extract_json_numbers(packet)),
            lambda n: n.rlike(INTEGER_PATTERN),
        ),
    )


def extract_packet_literals(packet: ColumnOrName) -> Column:
    """Extract all decoded keys and strings from the packet, plus all numbers in their original formatting."""
    return _empty_unless_json(
        packet, concat(_strings(packet), _extract_json_numbers(packet))
    )


def evidence_numbers(packet: ColumnOrName, strict: bool = False) -> Column:
    """Return the sorted, distinct numbers a packet supports: its JSON numbers and those in its keys and strings."""
    embedded_numbers = number_tokens(array_join(_strings(packet), "\n"), strict)
    return _empty_unless_json(
        packet, sorted_distinct(concat(embedded_numbers, _extract_json_numbers(packet)))
    )


def extract_integer_members(packet: ColumnOrName, *object_keys: str) -> Column:
    """Extract ``(name, count)``, as strings, for each integer-valued member of the named top-level objects."""
    tokens = _empty_unless_json(
        packet,
        matches(
            packet, rf"{JSON_STRING}(?:\s*+:\s*+(?:{JSON_NUMBER}|\{{)?+)?+|[\[\]{{}}]"
        ),
    )
    integer_value_pattern = r":\s*+(-?\d++)\z"

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        in_target = state["inside"]
        members = state["found"]
        depth_delta = (
            when(token.endswith("{") | (token == "["), 1)
            .when(token.isin("}", "]"), -1)
            .otherwise(0)
        )
        opens_target = token.endswith("{") & leading_string(token).isin(
            *object_keys
        ).eqNullSafe(True)
        is_member = in_target & (depth == 2) & token.rlike(integer_value_pattern)
        return struct(
            (depth + depth_delta).alias("depth"),
            when(depth == 1, opens_target).otherwise(in_target).alias("inside"),
            when(is_member, array_append(members, token))
            .otherwise(members)
            .alias("found"),
        )

    initial_state = struct(
        lit(0).alias("depth"),
        lit(False).alias("inside"),
        empty_string_array().alias("found"),
    )
    return transform(
        aggregate(tokens, initial_state, consume_token)["found"],
        lambda member: struct(
            leading_string(member).alias("name"),
            regexp_extract(member, integer_value_pattern, 1).alias("count"),
        ),
    )
