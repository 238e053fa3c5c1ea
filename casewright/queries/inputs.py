"""Input readers and default output paths shared by the named jobs."""

from pyspark.sql import DataFrame, SparkSession

from casewright.operators.cleaning import clean_events
from casewright.operators.sizing import repartition_if_small
from casewright.scratch import new_scratch_path
from casewright.sources.tables import read_rows, read_table


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(read_rows(spark, data_dir))


def read_spec_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_specs")


def read_drafts_to_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored drafts, repartitioning a small table to parallelize regex matching."""
    return repartition_if_small(
        read_table(spark, data_dir, "draft_sections"), "draft_id"
    )


def read_deliveries(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of delivered files, repartitioning a small table to parallelize decoding."""
    return repartition_if_small(read_table(spark, data_dir, table_name), "file_id")


def read_report_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the raw rows, report requests and report specs."""
    return (
        read_rows(spark, data_dir),
        read_table(spark, data_dir, "report_requests"),
        read_spec_table(spark, data_dir),
    )


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return ``output`` if given, otherwise a unique path named after the job in the shared checkpoint folder."""
    return str(output) if output else new_scratch_path(spark, job_name)
