"""Clean raw sheet rows into the typed *events* that every analysis reads."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, to_date

from casewright.columns import (
    AGE,
    CASE_ID,
    CORE_COLUMNS,
    COUNTRY,
    CRITERIA,
    OUTCOME,
    REACTION,
    RECEIVED,
    ROW_SEQ,
    SERIOUS,
    SEX,
)
from casewright.functions.fields import (
    age_band,
    parse_age,
    parse_date,
    equals_ignore_case,
)

# Short aliases for the label columns.
LABEL_COLUMNS = {
    "sex": SEX,
    "country": COUNTRY,
    "reaction": REACTION,
    "outcome": OUTCOME,
}

# Metadata key that marks a column as a null placeholder for one missing from the source.
ADDED_AS_NULL_KEY = "added_as_null"


def meets(criterion: str) -> str:
    """Return the name of the boolean event column for a seriousness criterion."""
    return f"meets_{criterion}"


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Strip and lowercase the column names. Raise ``ValueError`` if this produces duplicates."""
    names = [name.strip().lower() for name in rows.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Column names clash once normalised: {', '.join(duplicates)}")
    return rows if names == rows.columns else rows.toDF(*names)


def get_missing_columns(rows: DataFrame) -> list[str]:
    """Return the core columns missing from the source sheet, even if ``conform_schema`` has since added them."""
    present = [
        column.name
        for column in normalize_columns(rows).schema
        if ADDED_AS_NULL_KEY not in column.metadata
    ]
    return [name for name in CORE_COLUMNS if name not in present]


def conform_schema(rows: DataFrame) -> DataFrame:
    """Normalize column names and add missing core columns as nulls. The case id and ``row_seq`` are required."""
    rows = normalize_columns(rows)
    for required in (CASE_ID, ROW_SEQ):
        if required not in rows.columns:
            raise ValueError(f"The rows have no {required} column")
    missing = [name for name in CORE_COLUMNS if name not in rows.columns]
    null_cols = [
        lit(None).cast("string").alias(name, metadata={ADDED_AS_NULL_KEY: True})
        for name in missing
    ]
    return rows.select("*", *null_cols) if null_cols else rows


def clean_events(rows: DataFrame) -> DataFrame:
    """Add typed columns alongside the raw ones, without dropping any rows.

    Adds ``received_on``, ``is_serious``, ``age``, ``age_group``, ``sex``, ``country``, ``reaction``, ``outcome``
    and one ``meets_...`` flag per criterion. Spark prunes any that a job does not use.
    """
    rows = conform_schema(rows)
    is_date_typed = dict(rows.dtypes)[RECEIVED].startswith(("date", "timestamp"))
    typed_cols = {
        "received_on": to_date(RECEIVED) if is_date_typed else parse_date(RECEIVED),
        "is_serious": equals_ignore_case(SERIOUS, "serious"),
        "age": parse_age(AGE),
        **{
            label: expr(f"CAST({name} AS string)")
            for label, name in LABEL_COLUMNS.items()
        },
        **{
            meets(criterion): equals_ignore_case(criterion, "yes")
            for criterion in CRITERIA
        },
    }
    return rows.withColumns(typed_cols).withColumn("age_group", age_band("age"))
