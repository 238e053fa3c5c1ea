"""Jobs that clean event rows and deduplicate, list and persist cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from casewright.columns import (
    CASE_ID,
    CASE_KEY,
    CORE_COLUMNS,
    CRITERIA,
    PRODUCT_KEY,
    REACTION,
    ROW_SEQ,
    SERIOUS,
    VERSION,
)
from casewright.functions.fields import utc_midnight
from casewright.models.seriousness import triage_cases
from casewright.operators import cases, dictionary, duplicates, quality
from casewright.operators.joins import null_safe_join
from casewright.plans.stores import CaseStore, CurrentCaseStore, split_into_yearly_loads
from casewright.queries.inputs import output_folder, read_deliveries, read_events
from casewright.sinks.listings import write_case_listing
from casewright.sinks.tables import AppendOnlyTable
from casewright.sources.tables import read_rows, read_table


def clean_event_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row with a typed date, seriousness flag, age and age group."""
    cleaned_df = read_events(spark, data_dir).select(
        ROW_SEQ, "product", CASE_ID, "received_on", "is_serious", "age", "age_group"
    )
    return AppendOnlyTable(spark, output_folder(spark, output, "clean-rows")).replace(
        cleaned_df
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values lost during cleaning per product and field, and report the most frequent of them."""
    return quality.profile_field_quality(read_events(spark, data_dir), PRODUCT_KEY)


def case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per product and field, the cases whose later rows conflict with the first row or fill in its gaps."""
    return quality.count_case_conflicts(read_events(spark, data_dir), PRODUCT_KEY)


def misbanded_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's cases that are assigned to the wrong age group because the age unit is not years."""
    return quality.find_misclassified_ages(read_events(spark, data_dir), PRODUCT_KEY)


def reaction_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for reported reactions that differ from a dictionary term by a single typo."""
    return dictionary.suggest_spellings(
        read_events(spark, data_dir), read_table(spark, data_dir, "reaction_terms")
    )


def split_reaction_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cell into reactions and look up their dictionary terms. Terms containing commas are not split."""
    terms_df = read_table(spark, data_dir, "reaction_terms")
    return dictionary.split_reactions(
        read_events(spark, data_dir), terms_df, ROW_SEQ, "product"
    )


def serious_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows flagged as serious, indicating whether each row's case is also classified as serious."""
    return cases.serious_rows(read_events(spark, data_dir), PRODUCT_KEY)


def dedup_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the first row of each case in sheet order, and add the case's row count."""
    columns = [ROW_SEQ, "product", *CORE_COLUMNS]
    deduped_df = cases.get_first_rows(
        read_rows(spark, data_dir).select(*columns),
        PRODUCT_KEY,
        count("*").alias("row_count"),
    )
    return deduped_df.select(*columns, "row_count")


def latest_case_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest follow-up version of each case."""
    detail_columns = [name for name in CORE_COLUMNS if name not in (CASE_ID, *CRITERIA)]
    latest_df = cases.get_latest_versions(
        read_rows(spark, data_dir), PRODUCT_KEY, [VERSION, *detail_columns]
    )
    return latest_df.select(
        ROW_SEQ, "product", CASE_ID, VERSION, "version_date", *detail_columns
    )


def follow_up_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each product's serious cases would change if the latest follow-ups replaced the first rows."""
    return cases.summarize_follow_up_changes(read_events(spark, data_dir), PRODUCT_KEY)


def fifteen_day_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each serious case was submitted to the regulator within 15 days."""
    return cases.check_expedited_reporting(read_events(spark, data_dir), PRODUCT_KEY)


def case_listing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the case listing that accompanies a report: one row per case with all its reactions and outcomes."""
    listing_df = cases.build_case_listing(read_events(spark, data_dir), PRODUCT_KEY)
    return write_case_listing(listing_df, output_folder(spark, output, "case-listing"))


def case_store_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert yearly loads into the case store, submitting the last load twice to simulate a retry."""
    store = CaseStore(spark, output_folder(spark, output, "case-store"))
    loads = split_into_yearly_loads(read_rows(spark, data_dir))
    for load_name, load_df in [*loads, loads[-1]]:
        store.merge(load_df, load_name)
    return store.read()


def delivery_case_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the delivered CSV files into the current cases table and return each case with its merge action."""
    store = CurrentCaseStore(spark, output_folder(spark, output, "current-cases"))
    store.start_from(read_rows(spark, data_dir))
    actions_df = store.merge(read_deliveries(spark, data_dir, "csv_files"))
    merged_df = null_safe_join(store.read(), actions_df, CASE_KEY, "left").fillna(
        {"action": "untouched"}
    )
    reaction = col(REACTION).alias("reaction")
    return merged_df.select(
        "product", CASE_ID, "action", "version_date", SERIOUS, reaction, "file_id"
    )


def probable_duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of cases within a product that probably describe the same patient under different IDs."""
    return duplicates.find_probable_duplicates(
        read_events(spark, data_dir), PRODUCT_KEY
    )


def duplicate_case_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the case IDs connected by duplicate links and assign each cluster a master ID."""
    return duplicates.cluster_duplicates(read_rows(spark, data_dir))


def seriousness_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before_year: int = 2025,
) -> DataFrame:
    """Train and save a seriousness model on earlier cases, then score later cases and those with ambiguous flags."""
    model_dir = output_folder(spark, output, "seriousness-model")
    return triage_cases(
        read_events(spark, data_dir), utc_midnight(train_before_year), model_dir
    )
