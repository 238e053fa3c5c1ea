"""Format-independent validation and row extraction for decoded files.

Decoders convert files into a *sheet table*: each file is split into one or more parts of bounded size, each with
the file's raw header. Part 0 always exists. An unreadable file has an error message in ``fault`` and no header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_position,
    col,
    get,
    inline,
    isnotnull,
    lower,
    size,
    transform,
    when,
)

from casewright.columns import CASE_ID, CORE_COLUMNS, MISSING_COLUMNS
from casewright.functions.common import typed_literal
from casewright.functions.text import strip_space

FILE_COLUMNS = ["file_id", "product", "file_name"]
SHEET_SCHEMA = (
    "file_id bigint, product string, file_name string, part int, fault string, header array<string>, "
    "records array<struct<row_no: bigint, cells: array<string>, fault: string>>"
)
# Kept small because Spark reads stored tables in batches of a few thousand rows, and each row is a whole part.
RECORDS_PER_PART = 50
EMPTY_FILE_REASON = "the file is empty"

# Strings that spreadsheets and exports use for missing values. Note that 'NA' is also Namibia's country code.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_missing(cell: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Return null if the cell is empty or exactly matches a missing-value marker, otherwise the cell."""
    return when(~cell.isin("", *markers), cell)


def _with_status(sheets: DataFrame) -> DataFrame:
    """Normalize ``header``, preserving positions, and add the non-blank ``header_names`` and validation ``status``."""
    header_names = col("header_names")
    status = (
        when(isnotnull("fault"), "unreadable")
        .when(size(array_distinct(header_names)) < size(header_names), "header_clash")
        .when(~array_contains(header_names, CASE_ID), "no_case_id")
        .otherwise("ok")
    )
    return (
        sheets.withColumn(
            "header", transform("header", lambda name: lower(strip_space(name)))
        )
        .withColumn("header_names", F.filter("header", lambda name: name != ""))
        .withColumn("status", status)
    )


def validate_files(sheets: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``, failure ``reason``, header names and missing core columns."""
    reason = (
        when(col("status") == "header_clash", "two columns have the same name")
        .when(col("status") == "no_case_id", f"there is no {CASE_ID} column")
        .otherwise(col("fault"))
    )
    missing_columns = array_except(
        typed_literal(sorted(CORE_COLUMNS), "array<string>"), "header_names"
    )
    return _with_status(sheets.filter("part = 0")).select(
        *FILE_COLUMNS,
        "status",
        reason.alias("reason"),
        "header_names",
        missing_columns.alias(MISSING_COLUMNS),
    )


def get_invalid_files(sheets: DataFrame) -> DataFrame:
    """Return the files to quarantine, with the failure reason."""
    return (
        validate_files(sheets)
        .filter("status != 'ok'")
        .select(*FILE_COLUMNS, "status", "reason")
    )


def get_invalid_records(sheets: DataFrame) -> DataFrame:
    """Return the records to quarantine from valid files, with their cells and the failure reason."""
    records = (
        _with_status(sheets)
        .filter("status = 'ok'")
        .select(*FILE_COLUMNS, inline("records"))
    )
    return records.filter("fault IS NOT NULL").withColumnRenamed("fault", "reason")


def extract_valid_rows(
    sheets: DataFrame,
    columns: Sequence[str] = CORE_COLUMNS,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Return ``(file_id, product, row_no, *columns)`` for valid records in valid files. Cells are untrimmed strings."""
    positions = transform(
        typed_literal(columns, "array<string>"),
        lambda name: array_position("header", name).cast("int"),
    )
    # One expression per column would generate a method too large for the JVM to compile, and run three times slower.
    values = transform(
        "places",
        lambda position: null_if_missing(get("cells", position - 1), missing_markers),
    )
    return (
        _with_status(sheets)
        .filter("status = 'ok'")
        .withColumn("places", positions)
        .select("file_id", "product", "places", inline("records"))
        .filter("fault IS NULL")
        .withColumn("picked", values)
        .selectExpr(
            "file_id",
            "product",
            "row_no",
            *[f"picked[{i}] AS `{name}`" for i, name in enumerate(columns)],
        )
    )
