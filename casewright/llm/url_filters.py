"""Allow or block URLs using glob rules, matching all rules in a single pass over each URL. Requires no shuffle.

The rules are concatenated into one Shift-And automaton (Navarro and Raffinot, "Flexible Pattern Matching in
Strings", 2002) with one bit per character, packed into as many 64-bit words as needed. A ``*`` is a self-loop, so
its bit stays set. Matching never backtracks, so it is linear in the URL length for any rule set.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    try_url_decode,
    when,
)

from casewright.llm.batches import to_byte_buffer
from casewright.llm.corpus import text_or_empty

ALLOW, BLOCK = "allow", "block"

# Number of 64-bit words of automaton state that a task processes per chunk.
STATE_WORDS = 1 << 16

ALL_BYTES = np.arange(256)
CONTINUATION_BYTES = np.arange(0x80, 0xC0)
HOST_BYTES = ALL_BYTES[ALL_BYTES != ord("/")]


class UrlRule(NamedTuple):
    """A rule that matches URLs on a host or any of its subdomains whose path starts with ``path``.

    In both parts, ``*`` matches any characters and ``?`` matches one, but neither crosses from the host into the
    path. A trailing ``$`` in ``path`` anchors the match to the end of the URL's path. When several rules match,
    precedence goes to the highest ``priority``, then the longest rule, then a block rule, then the first listed.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0

    @property
    def text(self) -> str:
        return self.host + self.path


def _iter_glob_symbols(rule: UrlRule) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each byte of the rule's glob over ``.host/path``, with the bytes a wildcard can match at that position."""
    for symbol in f"*.{rule.host}".encode().lower():
        yield symbol, HOST_BYTES
    # Terminate the host with an extra slash so that a rule without a path cannot match a longer host.
    for symbol in (
        "/" + (rule.path[:-1] if rule.path.endswith("$") else rule.path + "*")
    ).encode():
        yield symbol, ALL_BYTES


class GlobAutomaton:
    """Finds the first matching rule in a list. The transition tables use 64 bytes per rule character."""

    def __init__(self, rules: Sequence[UrlRule]):
        globs = [list(_iter_glob_symbols(rule)) for rule in rules]
        num_words = sum(1 + len(glob) for glob in globs) // 64 + 1
        self._advance, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._initial, self._final = np.zeros((2, num_words), np.uint64)
        self._rule_at = np.full(64 * num_words + 1, -1, np.int32)

        def set_bit(table: np.ndarray, state: int, symbols=...) -> None:
            table[symbols, state // 64] |= np.uint64(1 << state % 64)

        state = 0
        for rule_index, glob in enumerate(globs):
            set_bit(self._initial, state)
            for symbol, wildcard_bytes in glob:
                if symbol == ord("*"):
                    set_bit(self._stay, state, wildcard_bytes)
                elif symbol == ord("?"):
                    set_bit(
                        self._advance,
                        state := state + 1,
                        np.setdiff1d(wildcard_bytes, CONTINUATION_BYTES),
                    )
                    set_bit(self._stay, state, CONTINUATION_BYTES)
                else:
                    set_bit(self._advance, state := state + 1, symbol)
            set_bit(self._final, state)
            self._rule_at[state] = rule_index
            state += 1

    def first_fit(self, targets: pa.Array) -> Iterator[pa.Array]:
        """Yield the index of the first matching rule for each target, or null, in chunks to bound memory use."""
        chunk_size = max(1, STATE_WORDS // len(self._initial))
        for start in range(0, len(targets), chunk_size):
            accepted = (
                self._run(*to_byte_buffer(targets[start : start + chunk_size]))
                & self._final
            )
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(accepted)), word_index]
            lowest_set_bit = np.bitwise_count(~bits & (bits - np.uint64(1)))
            yield pa.array(
                self._rule_at[64 * word_index + lowest_set_bit], mask=bits == 0
            )

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the final states for each target. Targets advance in lockstep until each is fully consumed."""
        order = np.argsort(np.diff(offsets))
        lengths = np.diff(offsets)[order]
        starts = offsets[order]
        states = np.tile(self._initial, (len(order), 1))
        for position, num_finished in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right").tolist()
        ):
            active = states[num_finished:]
            symbols = data[starts[num_finished:] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active[:] = shifted & self._advance[symbols] | active & self._stay[symbols]
        return states[np.argsort(order)]


def _build_match_target(host: Column, path: Column) -> Column:
    return concat(lit("."), host, lit("/"), path)


def _normalize_match_target(host: Column, path: Column) -> Column:
    """Build a match target with userinfo, port and trailing dot removed, escapes decoded and slashes collapsed."""
    decoded_path = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    normalized_path = regexp_replace(
        concat(lit("/"), decoded_path), r"/(?:\.?/)++", "/"
    )
    return _build_match_target(
        regexp_replace(host, r"(?s)^.*@|\.?(?::[0-9]*)?\z", ""), normalized_path
    )


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each input row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path from
    there to ``?`` or ``#``. If no rule matches, the normalized URL (port removed, escapes decoded, etc.) is tried
    and its match is reported as ``undisguised_rule``. If that also fails, the verdict is ``default``. A null URL,
    or one without ``://``, has an empty host and path. Rows are evaluated independently, so duplicates are
    preserved and empty input returns no rows. Other columns are ignored.
    """
    if not {default, *(rule.verdict for rule in rules)} <= {ALLOW, BLOCK}:
        raise ValueError(f"A verdict is {ALLOW!r} or {BLOCK!r}.")
    ranked_rules = sorted(
        rules, key=lambda rule: (-rule.priority, -len(rule.text), rule.verdict != BLOCK)
    )
    automaton = GlobAutomaton(ranked_rules)
    result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
    rule_results = pa.array(
        [(rule.text, rule.verdict) for rule in ranked_rules], result_type
    )

    @arrow_udf("rule string, verdict string")
    def match_rule(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for targets in batches:
            yield from map(rule_results.take, automaton.first_fit(targets))

    host, path = (
        regexp_extract(text_or_empty("url"), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    lower_host = translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    url_parts = pages.select("page_id", lower_host.alias("host"), path.alias("path"))
    host, path = col("host"), col("path")
    matches = url_parts.withColumns(
        {
            "written": match_rule(_build_match_target(host, path)),
            "plain": match_rule(_normalize_match_target(host, path)),
        }
    )
    return matches.select(
        *url_parts.columns,
        "written.rule",
        coalesce("written.verdict", "plain.verdict", lit(default)).alias("verdict"),
        when(isnull("written.rule"), col("plain.rule")).alias("undisguised_rule"),
    )
