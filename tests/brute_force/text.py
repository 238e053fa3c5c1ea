"""Reference implementation of the numeric grounding check for individual strings."""

import json
import re

# Patterns that match numbers in prose under the standard and strict rules.
STANDARD_NUMBER_PATTERN = re.compile(r"\b\d{1,3}(?:,\d{3})*(?:\.\d+)?\b")
STRICT_NUMBER_PATTERN = re.compile(r"\b(?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?\b")


class JsonNumber(str):
    """A JSON number stored as its original text."""


class JsonObject(list):
    """A JSON object stored as a list of (key, value) pairs."""


def _reject_constant(constant):
    raise ValueError(constant)


def parse_packet(packet):
    try:
        return json.loads(
            packet,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_constant,
            object_pairs_hook=JsonObject,
        )
    except (TypeError, ValueError):
        return None


def flatten_packet(packet):
    """Yield (path, kind, text) for every key, string and number in the packet."""
    queue = [([], parse_packet(packet))]
    for path, value in queue:
        match value:
            case JsonObject():
                queue += [([*path, key], member) for key, member in value]
                yield from (([*path, key], "key", key) for key, _ in value)
            case list():
                queue += [
                    ([*path, str(index)], item) for index, item in enumerate(value)
                ]
            case str():
                yield path, (
                    "number" if isinstance(value, JsonNumber) else "string"
                ), str(value)


def extract_integer_members(packet, *keys):
    """Return (name, count) for each integer member of the top-level objects named by ``keys``."""
    root = parse_packet(packet)
    objects = (
        [value for key, value in root if key in keys]
        if isinstance(root, JsonObject)
        else []
    )
    members = [
        member for value in objects if isinstance(value, JsonObject) for member in value
    ]
    return [
        (name, int(n))
        for name, n in members
        if isinstance(n, JsonNumber) and re.fullmatch(r"-?\d+", n)
    ]


def extract_number_tokens(text, pattern=STANDARD_NUMBER_PATTERN):
    return ["".join(match[0].split(",")) for match in pattern.finditer(text or "")]


def get_supporting_paths(packet, pattern=STANDARD_NUMBER_PATTERN):
    """Map each number in the packet to the JSON paths where it appears."""
    paths = {}
    for path, kind, text in flatten_packet(packet):
        for number in (
            [text] if kind == "number" else extract_number_tokens(text, pattern)
        ):
            paths.setdefault(number, set()).add("/".join(path))
    return paths


def find_unsupported_numbers(text, packet, pattern=STANDARD_NUMBER_PATTERN):
    supporting_paths = get_supporting_paths(packet, pattern)
    return sorted(
        {
            token
            for token in extract_number_tokens(text, pattern)
            if token not in supporting_paths
        }
    )


def is_failed_generation(text):
    return not text or text.startswith("[Error generating content:")


def words(text):
    return [word.lower() for word in re.findall(r"[^\W_]+", text or "")]


def joined(values):
    return ",".join(sorted(set(values)))
