"""Aggregate reaction rows into cases.

A *case* is all rows in a scope with exactly the same case id; rows with a null id form one case. Unless stated
otherwise, a case is represented by its first row in sheet order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_set,
    count,
    datediff,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from casewright.columns import (
    AGE,
    CASE_ID,
    COUNTRY,
    ROW_SEQ,
    SENT,
    SEX,
    VERSION_RECEIVED,
)
from casewright.functions.fields import parse_date
from casewright.operators.joins import skew_join
from casewright.operators.ranking import keep_first, keep_last
from casewright.scratch import materialize

# Sort key that puts undated versions first and a case's latest follow-up last.
VERSION_ORDER = ("version_date", ROW_SEQ)

EXPEDITED_DEADLINE_DAYS = 15


def case_key(by: Sequence[str]) -> list[str]:
    """Return the key columns of a case. The id comes first because it alone decides most sort comparisons."""
    return [CASE_ID, *by]


def get_first_rows(
    rows: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Return each case's first row in sheet order, with any ``extra_aggs`` computed over all its rows.

    The whole row is shuffled, so select only the required columns beforehand.
    """
    return keep_first(rows, case_key(by), [ROW_SEQ], *extra_aggs)


def with_version_date(rows: DataFrame) -> DataFrame:
    """Add ``version_date``, the date on which the row's version of the case was received."""
    return rows.withColumn("version_date", parse_date(VERSION_RECEIVED))


def get_latest_versions(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``row_seq``, ``version_date`` and the given columns of each case's latest follow-up."""
    versions = with_version_date(rows).select(
        ROW_SEQ, *by, CASE_ID, "version_date", *columns
    )
    return keep_last(versions, case_key(by), VERSION_ORDER)


def summarize_follow_up_changes(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize how each scope's serious case count would change if latest follow-ups replaced first rows."""
    cases = (
        with_version_date(events)
        .groupBy(*case_key(by))
        .agg(
            min_by("is_serious", ROW_SEQ).alias("at_first"),
            max_by("is_serious", struct(*VERSION_ORDER)).alias("by_now"),
        )
    )
    return cases.groupBy(*by).agg(
        expr("count(*) AS total_cases"),
        expr("count_if(at_first) AS serious_first"),
        expr("count_if(by_now) AS serious_newest"),
        expr("count_if(by_now AND NOT at_first) AS upgraded"),
        expr("count_if(at_first AND NOT by_now) AS downgraded"),
    )


def serious_rows(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the serious rows, with ``case_is_serious`` indicating whether their case also counts as serious.

    Only the few cases with a non-serious first row and a serious later row are joined back to the rows.
    """
    key = case_key(by)
    cases = get_first_rows(
        events.select(*key, ROW_SEQ, "is_serious"),
        by,
        F.max("is_serious").alias("ever_serious"),
    )
    understated = cases.filter("ever_serious AND NOT is_serious").select(
        *key, lit(True).alias("understated")
    )
    serious_rows = events.filter("is_serious").select(
        ROW_SEQ, *by, CASE_ID, "reaction", "outcome"
    )
    joined = skew_join(serious_rows, materialize(understated), key, "left")
    return joined.withColumn("case_is_serious", isnull("understated")).drop(
        "understated"
    )


def build_case_listing(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per case, with its first row's details and the distinct reactions and outcomes of all its rows."""

    def concat_distinct(column: str) -> Column:
        return array_join(sort_array(collect_set(column)), "; ")

    detail_cols = [
        ROW_SEQ,
        *by,
        CASE_ID,
        "received_on",
        "is_serious",
        AGE,
        SEX,
        COUNTRY,
    ]
    cases = get_first_rows(
        events.select(*detail_cols, "reaction", "outcome"),
        by,
        concat_distinct("reaction").alias("reactions"),
        concat_distinct("outcome").alias("outcomes"),
        count("*").alias("row_count"),
    )
    return cases.select(*detail_cols, "reactions", "outcomes", "row_count")


def check_expedited_reporting(
    events: DataFrame,
    by: Sequence[str] = (),
    deadline_days: int = EXPEDITED_DEADLINE_DAYS,
) -> DataFrame:
    """Check whether each serious case was sent to the regulator within the deadline."""
    dated = events.select(
        ROW_SEQ,
        *case_key(by),
        "is_serious",
        "received_on",
        parse_date(SENT).alias("sent_on")
    )
    days_taken = datediff("sent_on", "received_on")
    status = (
        when(days_taken.isNull(), "undated")
        .when(days_taken < 0, "inconsistent")
        .when(days_taken <= deadline_days, "on_time")
        .otherwise("late")
    )
    return (
        get_first_rows(dated, by)
        .filter("is_serious")
        .select(
            ROW_SEQ,
            *by,
            CASE_ID,
            "received_on",
            "sent_on",
            days_taken.alias("days_taken"),
            status.alias("status")
        )
    )
