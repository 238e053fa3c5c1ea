"""Jobs that validate, ingest and report on delivered files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, flatten, format_string, inline, lit, size

from casewright.columns import MISSING_COLUMNS
from casewright.functions.common import sorted_distinct
from casewright.operators.joins import union_all
from casewright.operators.quality import find_duplicate_files
from casewright.plans import intake
from casewright.plans.reporting import (
    FAULT_INJECTION_REPORT_ID,
    flagged_sections,
    plant_figure,
)
from casewright.queries.inputs import output_folder, read_deliveries, read_spec_table
from casewright.scratch import ScratchFolder
from casewright.sources.deliveries import unpack_archive
from casewright.sources.sheets import validate_files
from casewright.sources.tables import read_table

ARCHIVE_TABLES = {"xlsx": "workbook_files", "csv": "csv_files"}


@contextmanager
def _restore_archive(
    spark: SparkSession, data_dir: str, file_format: str
) -> Iterator[tuple[str, DataFrame]]:
    """Unpack the archived deliveries into a scratch folder and yield its path and manifest."""
    scratch_folder = ScratchFolder(spark)
    archive_df = read_deliveries(spark, data_dir, ARCHIVE_TABLES[file_format])
    try:
        yield scratch_folder.path, unpack_archive(
            archive_df, scratch_folder.path, file_format
        )
    finally:
        scratch_folder.discard()


def _ingest_archive(
    spark: SparkSession, data_dir: str, file_format: str, output: str | None
) -> DataFrame:
    with _restore_archive(spark, data_dir, file_format) as (input_dir, manifest_df):
        return intake.ingest_folder(
            spark,
            input_dir,
            file_format,
            output_folder(spark, output, "landed"),
            manifest_df,
        )


def workbook_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived workbooks to a folder and ingest them into a single table of raw string rows."""
    return _ingest_archive(spark, data_dir, "xlsx", output)


def csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived CSV files to a folder and ingest them into a single table of raw string rows."""
    return _ingest_archive(spark, data_dir, "csv", output)


def file_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status, normalized header and missing core columns of each delivered file."""
    list_columns = [
        array_join(name, ",").alias(name) for name in ("header_names", MISSING_COLUMNS)
    ]
    return union_all(
        validate_files(
            intake.DECODERS[file_format](
                read_deliveries(spark, data_dir, table), with_records=False
            )
        ).select(
            lit(file_format).alias("format"),
            "file_id",
            "product",
            "status",
            *list_columns
        )
        for file_format, table in ARCHIVE_TABLES.items()
    )


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that are byte-for-byte duplicates of an earlier file for the same product."""
    return union_all(
        find_duplicate_files(read_table(spark, data_dir, table)).select(
            lit(file_format).alias("format"), "*"
        )
        for file_format, table in ARCHIVE_TABLES.items()
    )


def workbook_periodic_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a periodic report and its audit log for each delivered workbook, and return the audited sections."""
    files_df = read_deliveries(spark, data_dir, "workbook_files")
    specs_df = read_spec_table(spark, data_dir)
    reports_df = intake.run_workbook_reports(
        files_df, specs_df, output_folder(spark, output, "workbook-reports")
    )
    return reports_df.select("file_id", "product", inline("sections")).select(
        "file_id",
        "product",
        "section_ord",
        "section_id",
        "evidence_packet",
        "generated_text",
        "evaluation.is_grounded",
    )


def workbook_configured_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every report type for each delivered workbook, including the fault-injection report with a fake figure."""
    specs_df = read_spec_table(spark, data_dir)
    output = output_folder(spark, output, "workbook-reports")
    with _restore_archive(spark, data_dir, "xlsx") as (input_dir, manifest_df):
        options = {
            "manifest": manifest_df,
            "generator_for": {FAULT_INJECTION_REPORT_ID: plant_figure},
        }
        reports_df = intake.run_folder_reports_by_type(
            spark, input_dir, specs_df, output, **options
        )
    unsupported_numbers = sorted_distinct(
        flatten("sections.evaluation.unsupported_numbers")
    )
    return reports_df.select(
        "file_id",
        "product",
        "report_id",
        size("sections").cast("long").alias("sections"),
        format_string("[%s]", array_join("sections.evidence_packet", ",")).alias(
            "packets"
        ),
        flagged_sections(),
        array_join(unsupported_numbers, ",").alias("unsupported_numbers"),
        "markdown",
    )


def workbook_quick_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the reporting period, case volume and top three reactions of each delivered workbook."""
    files_df = read_deliveries(spark, data_dir, "workbook_files")
    return intake.analyse_workbooks(
        files_df, output_folder(spark, output, "workbook-analysis")
    )
