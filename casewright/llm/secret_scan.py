"""Detect credentials in text and distinguish published examples from live secrets by how widely they occur.

Regex patterns find candidates, and distinct repositories and owners are then counted per candidate hash across the
corpus. A value shared by many unrelated owners is classified as a copied ``example``. A value limited to a few
owners is ``live`` if it looks random, and a ``placeholder`` otherwise. Only built-in Spark SQL functions are used,
and only candidate hashes and offsets are shuffled or stored.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    count_distinct,
    flatten,
    inline,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from casewright.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    to_keyed_documents,
    optional_text_column,
    text_or_empty,
    join_document_results,
    replace_document_text,
)
from casewright.operators.joins import skew_join
from casewright.operators.sizing import repartition_if_small
from casewright.scratch import Workspace, materialize


class SecretPattern(NamedTuple):
    """A secret detection regex. Capture group ``value`` must end the match and have at least ``least`` characters."""

    name: str
    pattern: str
    least: int
    value: int = 0
    followed_by: str = ""

    @property
    def search(self) -> str:
        return (
            f"{self.pattern}(?={self.followed_by})"
            if self.followed_by
            else self.pattern
        )


# Matches of these patterns are always reported.
BASE_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        value=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", least=20),
    SecretPattern("hex", r"[0-9a-f]{24,}", least=24),
)

# Matches of these broader patterns are reported only when classified as live.
EXTENDED_SECRET_PATTERNS = (
    SecretPattern(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\r\n]+)",
        least=40,
        value=1,
    ),
    SecretPattern(
        "url_password", r"://[^\s:/@]++:([^\s/@]++)", least=8, value=1, followed_by="@"
    ),
    SecretPattern("bearer", r"Bearer\x20++([A-Za-z0-9+/_.=~-]+)", least=20, value=1),
    SecretPattern("opaque", r"[A-Za-z0-9_-]{32,}", least=32),
)
SECRET_PATTERNS = BASE_SECRET_PATTERNS + EXTENDED_SECRET_PATTERNS

# Substrings that commonly mark placeholder values in documentation.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456"
)
MIN_DISTINCT_CHARACTERS = 8
REDACTION_MASK = "[REDACTED]"


class OwnershipConfig(NamedTuple):
    """Owner and repository column names, and the minimum distinct counts for classifying a value as an example.

    Null counts as a distinct owner or repository, and a missing column is treated as all nulls.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def _looks_random(value: Column, kind: Column) -> Column:
    alphabet = string.ascii_letters + string.digits
    n_unused_chars = length(call_function("translate", lit(alphabet), value, lit("")))
    has_diverse_chars = (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & (len(alphabet) - n_unused_chars >= MIN_DISTINCT_CHARACTERS)
    )
    # Opaque matches have no supporting context, so they must also switch character class more often than a name or slug.
    n_class_runs = regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+"))
    has_frequent_transitions = (
        value.rlike("[a-z]") & value.rlike("[A-Z]") & (2 * n_class_runs > length(value))
    )
    return (
        has_diverse_chars
        & ~value.rlike(PLACEHOLDER_PATTERN)
        & ((kind != "opaque") | has_frequent_transitions)
    )


def _extract_matches(pattern_index: int, secret_pattern: SecretPattern) -> Column:
    """Return a text's matches for one pattern, each with its end offset relative to the previous match's end."""
    matches = col(secret_pattern.name)
    gaps = F.slice(split("text", secret_pattern.search), 1, size(matches))

    def build_match_struct(pair: Column, ordinal: Column) -> Column:
        value = regexp_extract(
            pair["match"], secret_pattern.pattern, secret_pattern.value
        )
        return struct(
            lit(pattern_index).alias("kind_order"),
            lit(secret_pattern.name).alias("kind"),
            lit(secret_pattern.least).alias("least"),
            ordinal.alias("ordinal"),
            value.alias("value"),
            length(pair["match"]).alias("chars"),
            (length(pair["gap"]) + length(pair["match"])).alias("char_step"),
            (octet_length(pair["gap"]) + octet_length(pair["match"])).alias(
                "byte_step"
            ),
        )

    return when(
        size(matches) > 0,
        transform(
            arrays_zip(matches.alias("match"), gaps.alias("gap")), build_match_struct
        ),
    )


def _find_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return all candidate matches with their offsets, computed as cumulative sums to stay linear in text length."""
    ownership_cols = optional_text_column(docs, ownership.owner).alias(
        "owner"
    ), optional_text_column(docs, ownership.repository).alias("repository")
    texts = repartition_if_small(
        docs.select(
            *document_key_columns(), *ownership_cols, text_or_empty().alias("text")
        ),
        "doc_id",
    )
    with_matches = texts.withColumns(
        {
            pattern.name: regexp_extract_all("text", lit(pattern.search), 0)
            for pattern in SECRET_PATTERNS
        }
    )
    key_cols = [*DOCUMENT_KEY, "owner", "repository"]
    matches_by_pattern = array_compact(
        array(
            *[_extract_matches(i, pattern) for i, pattern in enumerate(SECRET_PATTERNS)]
        )
    )
    derived_cols = {
        "secret_hash": sha2("value", 256),
        "value_bytes": octet_length("value"),
        "long_enough": length("value") >= col("least"),
        "looks_random": _looks_random(col("value"), col("kind")),
    }
    matches = (
        with_matches.select(*key_cols, inline(flatten(matches_by_pattern)))
        .withColumns(derived_cols)
        .drop("value")
        .distinct()
    )
    cumulative_window = Window.partitionBy(*key_cols, "kind").orderBy("ordinal")
    end_offsets = {
        "end": F.sum("char_step").over(cumulative_window),
        "end_byte": F.sum("byte_step").over(cumulative_window),
    }
    start_offsets = {
        "start": col("end") - col("chars"),
        "value_byte": col("end_byte") - col("value_bytes"),
    }
    return (
        matches.withColumns(end_offsets)
        .withColumns(start_offsets)
        .filter("long_enough")
    )


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per finding per document, with its ``kind``, ``status`` and owner and repository counts.

    ``start`` and ``end`` are zero-based, end-exclusive code point offsets of the full match. ``value_byte`` and
    ``end_byte`` are UTF-8 byte offsets of the secret value. Matches of the same pattern never overlap, but matches
    of different patterns may.
    """
    with Workspace() as workspace:
        candidates = workspace.store(_find_candidates(docs, ownership))
        ownership_counts = candidates.groupBy("secret_hash").agg(
            count_distinct(struct("owner")).alias("n_owners"),
            count_distinct(struct("owner", "repository")).alias("n_repositories"),
        )
        is_example = (col("n_owners") >= ownership.example_owners) & (
            col("n_repositories") >= ownership.example_repositories
        )
        status = (
            when(is_example, "example")
            .when(col("looks_random"), "live")
            .otherwise("placeholder")
        )
        with_counts = skew_join(
            candidates,
            workspace.store(ownership_counts),
            ["secret_hash"],
            spread_by=[*DOCUMENT_KEY, "start"],
        )
        classified = with_counts.withColumn("status", status)
        findings = classified.filter(
            (col("kind_order") < len(BASE_SECRET_PATTERNS)) | (col("status") == "live")
        )
        offset_cols = ["start", "end", "value_byte", "end_byte"]
        classification_cols = ["secret_hash", "n_owners", "n_repositories", "status"]
        return materialize(
            findings.select(
                *DOCUMENT_KEY, "kind", "kind_order", *offset_cols, *classification_cols
            ).distinct()
        )


def scan_documents(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each input row, with findings sorted by start, then pattern order.

    Pattern order follows ``SECRET_PATTERNS``. Null, empty and clean texts have no findings. Duplicate rows get the
    same findings and count once towards the owner and repository counts. Other columns are ignored, and empty input
    returns no rows.
    """
    finding = struct(
        "start", "kind_order", "end", "kind", "status", "n_owners", "n_repositories"
    )
    by_document = find_secrets(docs, ownership).groupBy(*DOCUMENT_KEY)
    doc_findings = by_document.agg(sort_array(collect_list(finding)).alias("findings"))
    keys = docs.select("doc_id", struct(*document_key_columns()).alias("key"))
    joined = keys.join(
        doc_findings.select(struct(*DOCUMENT_KEY).alias("key"), "findings"),
        "key",
        "left",
    )
    return joined.select("doc_id", coalesce("findings", array()).alias("findings"))


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    keep_examples: bool = False,
) -> DataFrame:
    """Replace each secret value with ``REDACTION_MASK``, preserving all rows and columns of ``docs``.

    Overlapping secrets are merged into one mask. Texts with no findings, including nulls, are unchanged. A leaked
    key can be copied as widely as a harmless one, so examples are also redacted unless ``keep_examples`` is set.
    """
    findings = find_secrets(docs, ownership).filter(
        (col("status") != "example") | lit(not keep_examples)
    )
    offset_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        "value_byte", "kind_order"
    )
    prev_max_end = F.max("end_byte").over(
        offset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = when(col("value_byte") >= col("hidden_to"), struct("hidden_to", "value_byte"))
    by_document = findings.withColumn(
        "hidden_to", coalesce(prev_max_end, lit(0))
    ).groupBy(*DOCUMENT_KEY)
    unredacted_spans = by_document.agg(
        sort_array(collect_list(gap)).alias("gaps"), F.max("end_byte").alias("tail")
    )

    def slice_bytes(start: Column, end: Column) -> Column:
        return substring(
            "bytes", (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    joined = join_document_results(
        to_keyed_documents(docs), materialize(unredacted_spans)
    )
    joined = joined.withColumn("bytes", text_or_empty("document.text").cast("binary"))
    unredacted_parts = transform(
        "gaps", lambda span: slice_bytes(span["hidden_to"], span["value_byte"])
    )
    redacted_text = array_join(
        array_append(unredacted_parts, slice_bytes(col("tail"), length("bytes"))),
        REDACTION_MASK,
    )
    return replace_document_text(
        joined.withColumn("new_text", coalesce(redacted_text, "document.text")),
        docs.columns,
    )
