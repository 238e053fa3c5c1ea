"""Pipeline that turns raw documents into packed training sequences: filter, deduplicate, redact, pack.

Each stage takes the Spark session, the previous stage's output and the table directory. All but the last preserve
their input columns, whatever their names, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from casewright.llm.line_dedup import drop_duplicate_lines
from casewright.llm.quality_rules import drop_low_quality
from casewright.llm.queries import build_packing_plan, read_corpus_table
from casewright.llm.secret_scan import redact_secrets
from casewright.llm.simhash import drop_near_duplicates
from casewright.scratch import Workspace, scoped_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen lines and drop documents with no lines left. Null and blank texts pass through."""
    return drop_duplicate_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every detected secret. No rows are dropped, and texts without secrets are unchanged."""
    return redact_secrets(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's chunks into 2,048-token sequences. A null or empty text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to Parquet and read by the next."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    previous = None
    output_dir = scoped_folder(spark)
    with Workspace() as workspace:
        for _, stage in cleaning_stages:
            with scratch_scope():
                docs = previous = workspace.store(
                    stage(spark, docs, sf_dir), replacing=previous
                )
        with scratch_scope():
            return output_dir.store(packing_stage(spark, docs, sf_dir))
