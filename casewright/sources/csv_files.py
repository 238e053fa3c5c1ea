"""CSV readers for many small delivered files, each with its own header, or for a single large export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    floor,
    get,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

from casewright.columns import ROW_SEQ
from casewright.functions.common import quoted, with_column_evaluated_once
from casewright.functions.text import matches
from casewright.operators.cleaning import normalize_columns
from casewright.sources.sheets import (
    EMPTY_FILE_REASON,
    FILE_COLUMNS,
    MISSING_MARKERS,
    RECORDS_PER_PART,
    null_if_missing,
)

# Only a leading quote starts a quoted field; quotes elsewhere are literal. Backslashes are always literal.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n|\z))*+'
# Each match is anchored to the end of the previous one and skips empty lines. Only end of input yields an empty record.
RECORD_PATTERN = (
    rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)\r?(?:\n|\z)"
)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({QUOTED_TEXT_PATTERN})"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _split_record(record: Column) -> Column:
    return transform(
        matches(concat(record, lit(",")), f"({FIELD_PATTERN}),", 1), _unquote
    )


def decode_csv(files: DataFrame, with_records: bool = True) -> DataFrame:
    """Parse delivered UTF-8 CSV files into a sheet table.

    Records are split with a regex because Spark's CSV reader applies one header to all files and cannot detect
    invalid UTF-8 or truncation inside a quoted field. If ``with_records`` is false, the whole file is still
    validated, but only its header is kept.
    """
    text = try_validate_utf8(col("content").cast("string"))
    file_error = (
        when(coalesce(length("content"), lit(0)) == 0, EMPTY_FILE_REASON)
        .when(text.isNull(), "the file is not valid UTF-8")
        .when(
            ~try_element_at("lines", lit(-1)).eqNullSafe(""),
            "the file ends inside a quoted field",
        )
    )
    files = files.select(*FILE_COLUMNS, "content")
    validated_df = with_column_evaluated_once(
        files, "lines", matches(text, RECORD_PATTERN, 1)
    ).withColumn("fault", file_error)
    lines_df = validated_df.withColumn(
        "lines", expr("if(fault IS NULL, array_remove(lines, ''), array())")
    )
    if not with_records:
        lines_df = lines_df.withColumn("lines", F.slice("lines", 1, 1))

    last_part = greatest(floor((size("lines") - 2) / RECORDS_PER_PART), lit(0)).cast(
        "int"
    )
    slices = transform(
        sequence(lit(0), last_part),
        lambda part: F.slice("lines", part * RECORDS_PER_PART + 2, RECORDS_PER_PART),
    )
    parts_df = lines_df.withColumn(
        "header", when(isnull("fault"), _split_record(get("lines", 0)))
    ).select(
        *FILE_COLUMNS, "fault", "header", posexplode(slices).alias("part", "part_lines")
    )

    def build_record(cells: Column, index: Column) -> Column:
        row_no = col("part").cast("long") * RECORDS_PER_PART + index + 1
        record_error = when(
            size(cells) > size("header"), "the record has more fields than the header"
        )
        return struct(
            row_no.alias("row_no"), cells.alias("cells"), record_error.alias("fault")
        )

    records = transform(transform("part_lines", _split_record), build_record)
    return parts_df.select(
        *FILE_COLUMNS, "part", "fault", "header", records.alias("records")
    )


def read_csv_export(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read raw rows from a CSV export of any size, stored as one file or several with the same header.

    ``row_seq`` is a struct that sorts by file path, then by position within the file. Large files are split across
    tasks unless ``multiline`` is set to allow line breaks in quoted fields.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=multiline, enforceSchema=False
    )
    row_seq = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
    )
    rows = normalize_columns(raw_df.select("*", row_seq.alias(ROW_SEQ)))
    data_columns = {name: col(quoted(name)) for name in rows.columns if name != ROW_SEQ}
    return rows.withColumns(
        {
            name: null_if_missing(column, missing_markers)
            for name, column in data_columns.items()
        }
    )
