"""Data quality checks that surface what cleaning and deduplication drop or mask, for review before reporting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lower,
    nvl2,
    sha2,
    trim,
    try_element_at,
    when,
)

from casewright.columns import AGE, AGE_UNIT, CRITERIA, RECEIVED, ROW_SEQ, SERIOUS
from casewright.functions.common import typed_literal
from casewright.functions.fields import age_band
from casewright.operators.cases import case_key, get_first_rows
from casewright.operators.joins import skew_join
from casewright.operators.ranking import keep_first
from casewright.scratch import materialize

# Cleaned fields that reports read only from the first row of each case.
CASE_FIELDS = ("received_on", "is_serious", "age", "sex", "country")

YEARS_PER_UNIT = {
    "decade": 10,
    "month": 1 / 12,
    "week": 7 / 365.25,
    "day": 1 / 365.25,
    "hour": 1 / (24 * 365.25),
}


def _validity_conditions() -> dict[str, Column]:
    return {
        RECEIVED: isnotnull("received_on"),
        SERIOUS: lower(SERIOUS).isin("serious", "not serious"),
        AGE: isnotnull("age_group"),
        **{criterion: lower(criterion).isin("yes", "no") for criterion in CRITERIA},
    }


def profile_field_quality(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row, null and invalid counts and the most common invalid value, per scope and cleaned field.

    All fields are profiled in one scan. Only null and invalid values are counted individually. Each row also emits
    one entry with a null field for the row total, which is replicated to every field after aggregation.
    """
    conditions = _validity_conditions()
    invalid_entries = [
        when(
            ~is_valid.eqNullSafe(True),
            expr(f"struct('{name}' AS field, CAST({name} AS string) AS value)"),
        )
        for name, is_valid in conditions.items()
    ]
    total_entry = expr(
        "struct(CAST(NULL AS string) AS field, CAST(NULL AS string) AS value)"
    )
    entries = events.select(
        *by, explode(array(total_entry, *invalid_entries)).alias("entry")
    ).filter("entry IS NOT NULL")
    counts = (
        entries.select(*by, "entry.*")
        .groupBy(*by, "field", "value")
        .agg(count("*").alias("n"))
    )
    fields = nvl2(
        "field", array("field"), typed_literal(list(conditions), "array<string>")
    )
    return (
        counts.select(
            *by,
            isnull("field").alias("is_total"),
            "value",
            "n",
            explode(fields).alias("field"),
        )
        .groupBy(*by, "field")
        .agg(
            expr("sum(if(is_total, n, 0)) AS row_count"),
            expr("sum(if(NOT is_total AND value IS NULL, n, 0)) AS null_rows"),
            expr("sum(if(value IS NOT NULL, n, 0)) AS unusable_rows"),
            expr(
                "min_by(value, (-n, value)) FILTER (WHERE value IS NOT NULL) AS commonest_unusable"
            ),
        )
    )


def count_case_conflicts(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the cases that lose information when deduplicated to their first row, per scope and field.

    A case is ``conflicting`` if its rows have different values, and ``filled_later`` if its first row is null but
    a later one is not. Comparing min and max detects conflicts without collecting the values.
    A missing seriousness flag is treated as null here, although reports count it as not serious.
    """
    events = events.withColumn(
        "is_serious", when(isnotnull(SERIOUS), col("is_serious"))
    )
    conflict_flags = [
        expr(f"min({name}) != max({name}) AS differs_{name}") for name in CASE_FIELDS
    ]
    filled_later_flags = [
        expr(
            f"min(if({name} IS NULL, NULL, {ROW_SEQ})) > min({ROW_SEQ}) AS late_{name}"
        )
        for name in CASE_FIELDS
    ]
    cases = events.groupBy(*case_key(by)).agg(*conflict_flags, *filled_later_flags)
    field_structs = [
        expr(
            f"('{name}' AS field, count_if(differs_{name}) AS conflicting, count_if(late_{name}) AS filled_later)"
        )
        for name in CASE_FIELDS
    ]
    scope_counts = cases.groupBy(*by).agg(
        count("*").alias("cases"), array(*field_structs).alias("lines")
    )
    return scope_counts.select("*", inline("lines")).select(
        *by, "field", "cases", "conflicting", "filled_later"
    )


def find_misclassified_ages(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the cases assigned to the wrong age band because reports treat ages as years regardless of unit."""
    unit = lower(trim(AGE_UNIT)).alias("unit")
    cases = get_first_rows(events.select(*case_key(by), ROW_SEQ, "age", unit), by)
    age_in_years = col("age") * try_element_at(
        typed_literal(YEARS_PER_UNIT, "map<string, double>"), "unit"
    )
    return (
        cases.filter(age_in_years.isNotNull())
        .groupBy(
            *by,
            "unit",
            age_band("age").alias("reported_band"),
            age_band(age_in_years).alias("true_band"),
        )
        .agg(count("*").alias("cases"))
        .filter("NOT reported_band <=> true_band")
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return the files whose content duplicates an earlier file for the same product, with the ``original_file_id``.

    Ingestion keeps these files, so they inflate row-level counts. File content is hashed before the shuffle.
    """
    digests = materialize(
        files.select(
            "file_id", "product", "arrived_at", sha2("content", 256).alias("digest")
        )
    )
    originals = keep_first(
        digests,
        ["product", "digest"],
        ["arrived_at", "file_id"],
        count("*").alias("copies"),
    )
    duplicate_groups = originals.filter("copies > 1").selectExpr(
        "product", "digest", "file_id AS original_file_id", "copies"
    )
    duplicates = skew_join(digests, duplicate_groups, ["product", "digest"]).filter(
        "file_id != original_file_id"
    )
    return duplicates.select("file_id", "product", "original_file_id", "copies")
