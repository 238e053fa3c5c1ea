"""Schemas and readers for the input tables. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from casewright.columns import ROW_SEQ
from casewright.operators.cleaning import normalize_columns

DELIVERY_SCHEMA = "file_id bigint, product string, file_name string, arrived_at timestamp, content binary"

SCHEMAS = {
    "workbook_files": DELIVERY_SCHEMA,
    "csv_files": DELIVERY_SCHEMA,
    "report_specs": (
        "report_id string, title string, system_prompt string, "
        "sections array<struct<id: string, title: string, evidence_keys: array<string>, instructions: string>>"
    ),
    "report_requests": "request_id bigint, product string, report_id string, requested_at timestamp",
    "reporting_windows": "window_id bigint, product string, start_date date, end_date date",
    "draft_sections": (
        "draft_id bigint, run_id bigint, report_id string, product string, section_ord int, section_id string, "
        "model_name string, generated_at timestamp, stored_at timestamp, evidence_packet string, generated_text string"
    ),
    "retry_calls": (
        "call_id bigint, draft_id bigint, model_name string, called_at timestamp, logged_at timestamp, "
        "status_code int, reply_text string, error_message string"
    ),
    "review_decisions": "review_id bigint, draft_id bigint, reviewer string, decided_at timestamp, decision string",
    "reaction_terms": "term_code bigint, term_name string, term_kind string, parent_code bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw adverse-event rows. The schema is inferred because later steps depend on which columns exist.

    If there is no ``row_seq`` column, rows are assumed to be stored in their original sheet order.
    """
    rows = spark.read.parquet(f"{data_dir}/icsr_rows.parquet")
    if ROW_SEQ not in normalize_columns(rows).columns:
        rows = rows.withColumn(
            ROW_SEQ, struct("_metadata.file_path", "_metadata.row_index")
        )
    return normalize_columns(rows)
