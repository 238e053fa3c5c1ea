"""Standard analysis jobs, grouped by product unless otherwise noted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from casewright.columns import PRODUCT_KEY
from casewright.functions.fields import utc_midnight
from casewright.operators import (
    analyses,
    calendars,
    dictionary,
    facts,
    signals,
    sketches,
    trends,
)
from casewright.plans.stores import FactStore
from casewright.queries.inputs import output_folder, read_events
from casewright.sinks.tables import AppendOnlyTable
from casewright.sources.tables import read_rows, read_table


def reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's first and last receipt dates, along with their formatted values for reports."""
    return analyses.reporting_period(read_events(spark, data_dir), PRODUCT_KEY)


def case_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, serious and non-serious cases per product."""
    return analyses.case_volume(read_events(spark, data_dir), PRODUCT_KEY)


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by product and age band."""
    return analyses.age_distribution(read_events(spark, data_dir), PRODUCT_KEY)


def sex_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by product and recorded sex, including missing values."""
    return analyses.sex_distribution(read_events(spark, data_dir), PRODUCT_KEY)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by case count for each product."""
    return analyses.top_countries(read_events(spark, data_dir), PRODUCT_KEY)


def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's age, sex and country breakdowns in one table."""
    return analyses.summarize_demographics(read_events(spark, data_dir), PRODUCT_KEY)


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reaction rows by product and outcome."""
    return analyses.outcome_distribution(read_events(spark, data_dir), PRODUCT_KEY)


def serious_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases that meet each of the six seriousness criteria, per product."""
    return analyses.serious_criteria(read_events(spark, data_dir), PRODUCT_KEY)


def top_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten most reported reactions."""
    return analyses.top_reactions(read_events(spark, data_dir), PRODUCT_KEY)


def top_serious_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten most reported reactions among serious rows."""
    return analyses.top_serious_reactions(read_events(spark, data_dir), PRODUCT_KEY)


def portfolio_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall age, sex and country breakdowns, deduplicating cases across products."""
    return analyses.summarize_demographics(read_events(spark, data_dir))


def regional_yearly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case volume by country and year of receipt, across all products."""
    events = read_events(spark, data_dir).withColumn(
        "received_year", year("received_on")
    )
    return analyses.case_volume(events, ["country", "received_year"])


def fact_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fact table shared by all report types, covering every product that has rows or a report request."""
    rows = read_rows(spark, data_dir)
    requests = read_table(spark, data_dir, "report_requests")
    table = AppendOnlyTable(spark, output_folder(spark, output, "facts"))
    return table.replace(
        facts.build_fact_table(rows, PRODUCT_KEY, requests.select(*PRODUCT_KEY))
    )


def incremental_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    new_load_year: int = 2026,
) -> DataFrame:
    """Build the fact table as of the start of ``new_load_year``, then refresh only the products with later rows."""
    rows = read_rows(spark, data_dir)
    is_new = col("loaded_at") >= utc_midnight(new_load_year)
    store = FactStore(spark, output_folder(spark, output, "fact-store"))
    store.build(rows.filter(~is_new))
    store.refresh(rows, rows.filter(is_new))
    return store.read()


def window_case_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and cases in each window of each product's reporting calendar."""
    windows = read_table(spark, data_dir, "reporting_windows")
    return calendars.count_cases_per_window(
        read_events(spark, data_dir), windows, PRODUCT_KEY
    )


def interval_cumulative_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each reaction's rows within each reporting window and cumulatively up to the window's end."""
    windows = read_table(spark, data_dir, "reporting_windows")
    return calendars.count_interval_and_cumulative(
        read_events(spark, data_dir), windows, PRODUCT_KEY
    )


def monthly_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly cases per product, with the month-over-month change and a running total."""
    return trends.count_monthly_cases(read_events(spark, data_dir), PRODUCT_KEY)


def emerging_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five reactions with the largest year-over-year increase."""
    return trends.emerging_reactions(read_events(spark, data_dir), PRODUCT_KEY)


def disproportionality_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reaction's reporting rate for a product with its rate for all other products."""
    return signals.compute_disproportionality(read_events(spark, data_dir))


def co_reported_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of reactions that co-occur in at least three cases of a product."""
    return signals.find_co_reported_reactions(read_events(spark, data_dir))


def organ_class_tabulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each product's reactions to organ classes using the reaction dictionary."""
    terms = read_table(spark, data_dir, "reaction_terms")
    return dictionary.count_by_organ_class(
        read_events(spark, data_dir), terms, PRODUCT_KEY
    )


def approx_case_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a case sketch per reaction and year, and estimate yearly and overall case counts from the sketches."""
    table = AppendOnlyTable(spark, output_folder(spark, output, "case-sketches"))
    return sketches.estimate_case_counts(
        table.replace(sketches.build_yearly_case_sketches(read_events(spark, data_dir)))
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and quartiles of patient age per product."""
    return sketches.estimate_age_quartiles(read_events(spark, data_dir), PRODUCT_KEY)


def approx_frequent_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reactions that account for at least 0.5% of all serious rows, with estimated counts."""
    return sketches.find_frequent_reactions(
        read_events(spark, data_dir).filter("is_serious")
    )
