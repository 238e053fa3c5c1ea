"""Jobs that ingest source files. An invalid file is quarantined with a reason and never fails the job.

``files`` is a DataFrame of source files: either an archive table or a folder loaded with
``casewright.sources.deliveries.read_folder``.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, expr, lit

from casewright.columns import MISSING_COLUMNS, ROW_SEQ
from casewright.functions.common import typed_literal
from casewright.operators import analyses
from casewright.operators.facts import STANDARD_ANALYSES, Analysis, build_fact_table
from casewright.operators.generation import Generator
from casewright.plans.flow import ReportFlow
from casewright.plans.reporting import (
    PERIODIC,
    build_periodic_reports,
    build_plain_reports,
    publish_run,
)
from casewright.scratch import materialize, scratch_scope
from casewright.session import run_concurrently
from casewright.sinks.files import write_json, write_parquet
from casewright.sinks.versions import replacing_output
from casewright.sources.csv_files import decode_csv
from casewright.sources.deliveries import read_folder
from casewright.sources.sheets import (
    MISSING_MARKERS,
    get_invalid_files,
    get_invalid_records,
    validate_files,
    extract_valid_rows,
)
from casewright.sources.workbooks import decode_workbooks

DECODERS = {"xlsx": decode_workbooks, "csv": decode_csv}


@scratch_scope()
def ingest(
    files: DataFrame,
    file_format: str,
    output: str,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Ingest 'xlsx' or 'csv' files into a single table of raw text rows, and return the written table.

    Writes ``rows/``, ``files/`` (each file's status and missing columns), ``quarantined_files/`` and
    ``quarantined_records/``. Each file is decoded only once.
    """
    spark = files.sparkSession
    sheets = materialize(DECODERS[file_format](files))
    with replacing_output(spark, output) as folder:
        ingested_rows, *_ = run_concurrently(
            spark,
            lambda: write_parquet(
                extract_valid_rows(sheets, missing_markers=missing_markers),
                f"{folder}/rows",
            ),
            lambda: write_parquet(validate_files(sheets), f"{folder}/files"),
            lambda: write_json(
                get_invalid_files(sheets), f"{folder}/quarantined_files"
            ),
            lambda: write_json(
                get_invalid_records(sheets), f"{folder}/quarantined_records"
            ),
        )
    return ingested_rows


def ingest_folder(
    spark: SparkSession,
    folder: str,
    file_format: str,
    output: str,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Run ``ingest`` on all files in a folder. Files are quarantined based on their content, not their name."""
    return ingest(read_folder(spark, folder, manifest), file_format, output)


def _load_workbooks(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decode workbooks and return the valid rows (numbered in sheet order), the valid files and the invalid files."""
    sheets = materialize(decode_workbooks(files))
    valid_files = (
        validate_files(sheets)
        .filter("status = 'ok'")
        .select("file_id", "product", "file_name", MISSING_COLUMNS)
    )
    return (
        extract_valid_rows(sheets).withColumnRenamed("row_no", ROW_SEQ),
        valid_files,
        get_invalid_files(sheets),
    )


def run_workbook_reports(
    files: DataFrame,
    specs: DataFrame,
    output: str,
    generator: Generator | None = None,
    report_id: str = PERIODIC,
    **options,
) -> DataFrame:
    """Write a separate periodic report and audit log for each workbook, and return the reports.

    See ``casewright.plans.reporting`` for the output layout. ``options`` are passed to ``ReportFlow``.
    """
    rows, valid_files, invalid_files = _load_workbooks(files)
    requests = materialize(valid_files.withColumn("report_id", lit(report_id)))
    flow = ReportFlow(
        rows, requests, specs, generator, by=("file_id",), **options
    ).only(report_id)
    reports = build_periodic_reports(flow)
    publish_run(reports, invalid_files, output, ["file_id", "product", "file_name"])
    return reports


def run_folder_reports(
    spark: SparkSession,
    folder: str,
    specs: DataFrame,
    output: str,
    generator: Generator | None = None,
    manifest: DataFrame | None = None,
    **options,
) -> DataFrame:
    """Call ``run_workbook_reports`` on the workbooks in a folder."""
    return run_workbook_reports(
        read_folder(spark, folder, manifest), specs, output, generator, **options
    )


def run_folder_reports_by_type(
    spark: SparkSession,
    folder: str,
    specs: DataFrame,
    output: str,
    report_ids: Sequence[str] | None = None,
    generator: Generator | None = None,
    manifest: DataFrame | None = None,
    **options,
) -> DataFrame:
    """Write and return one report per workbook in a folder and per report type (all types by default).

    Reports use the plain layout and are named ``<file id>,<type>.md``. A type without a spec raises ``ValueError``.
    """
    known_ids = set(specs.agg(collect_set("report_id")).first()[0])
    requested_ids = known_ids if report_ids is None else set(report_ids)
    if requested_ids - known_ids:
        raise ValueError(
            f"There is no spec for {', '.join(sorted(requested_ids - known_ids))}"
        )
    rows, valid_files, invalid_files = _load_workbooks(
        read_folder(spark, folder, manifest)
    )
    requests = materialize(
        valid_files.withColumn(
            "report_id", explode(typed_literal(sorted(requested_ids), "array<string>"))
        )
    )
    requested_specs = specs.filter(col("report_id").isin(requested_ids))
    reports = build_plain_reports(
        ReportFlow(
            rows, requests, requested_specs, generator, by=("file_id",), **options
        )
    )
    publish_run(
        reports,
        invalid_files,
        output,
        ["file_id", "report_id", "product", "file_name"],
        ["file_id", "report_id"],
    )
    return reports


@scratch_scope()
def analyse_workbooks(files: DataFrame, output: str, top: int = 3) -> DataFrame:
    """Summarize each workbook's reporting period, case volume and top reactions (formatted as 'term=count; ...').

    No spec or generator is required. Skipped files are listed in ``quarantine/``.
    """
    rows, valid_files, invalid_files = _load_workbooks(files)
    reaction_tallies = {
        "top_reactions": analyses.REACTIONS,
        "top_serious_reactions": analyses.SERIOUS_REACTIONS,
    }
    catalogue = {
        key: STANDARD_ANALYSES[key] for key in ("reporting_period", "case_volume")
    }
    catalogue |= {
        key: Analysis((replace(tally, top=top),))
        for key, tally in reaction_tallies.items()
    }

    def pivot_fact(key: str, label: str, column: str) -> Column:
        return expr(
            f"max({column}) FILTER (WHERE evidence_key = '{key}' AND label = '{label}') AS {label}"
        )

    def concat_counts(key: str) -> Column:
        entry_sql = (
            f"if(evidence_key = '{key}', concat_ws('=', label, value_long), NULL)"
        )
        return expr(
            f"coalesce(listagg({entry_sql}, '; ') WITHIN GROUP (ORDER BY ord), '') AS {key}"
        )

    group_cols = ["file_id", "product"]
    summary = (
        build_fact_table(rows, group_cols, valid_files.select(*group_cols), catalogue)
        .groupBy(*group_cols)
        .agg(
            *[
                pivot_fact("reporting_period", label, "value_str")
                for label in ("start_date", "end_date")
            ],
            *[
                pivot_fact("case_volume", total.null_label, "value_long")
                for total in analyses.VOLUME_TOTALS
            ],
            *map(concat_counts, reaction_tallies),
        )
    )
    with replacing_output(files.sparkSession, output) as folder:
        write_json(invalid_files, f"{folder}/quarantine")
        return write_parquet(summary, f"{folder}/summary")


def analyse_folder(
    spark: SparkSession, folder: str, output: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Run ``analyse_workbooks`` on the workbooks in a folder."""
    return analyse_workbooks(read_folder(spark, folder, manifest), output)
