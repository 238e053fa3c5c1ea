"""Detect duplicate cases that have different ids, which deduplication by id misses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    struct,
    unix_date,
)

from casewright.columns import CASE_ID, DUPLICATE_OF, ROW_SEQ
from casewright.operators.cases import case_key, get_first_rows
from casewright.operators.components import connected_components
from casewright.operators.joins import PAIR_ROWS_PER_SALT, prefilter_by_keys, skew_join
from casewright.scratch import materialize

DUPLICATE_MATCH_COLUMNS = ("age", "sex", "country", "reaction")


def find_probable_duplicates(
    events: DataFrame, by: Sequence[str] = (), max_days_apart: int = 14
) -> DataFrame:
    """Find case pairs in a scope with the same age, sex, country and reaction, received within ``max_days_apart``.

    Cases are blocked on those columns and a date bucket of ``max_days_apart + 1`` days, then compared only with the
    same bucket and the next. Two cases in one block always match, so comparisons are proportional to the output.
    """
    rows_with_id = events.filter(isnotnull(CASE_ID)).select(
        *case_key(by), ROW_SEQ, *DUPLICATE_MATCH_COLUMNS, "received_on"
    )
    cases = get_first_rows(rows_with_id, by).dropna(
        subset=[*DUPLICATE_MATCH_COLUMNS, "received_on"]
    )
    date_bucket = floor(unix_date("received_on") / (max_days_apart + 1))
    blocking_key = [*by, *DUPLICATE_MATCH_COLUMNS, "stretch"]
    cases = materialize(
        cases.withColumn("stretch", date_bucket).select(
            *blocking_key, "received_on", CASE_ID
        )
    )

    def build_join_side(alias: str) -> DataFrame:
        return cases.select(
            *blocking_key, struct("received_on", col(CASE_ID).alias("id")).alias(alias)
        )

    earlier = build_join_side("earlier").withColumn(
        "stretch", explode(array("stretch", col("stretch") + 1))
    )
    return (
        skew_join(
            build_join_side("later"),
            earlier,
            blocking_key,
            rows_per_salt=PAIR_ROWS_PER_SALT,
        )
        .filter("earlier < later")
        .select(
            *by,
            least("earlier.id", "later.id").alias("case_a"),
            greatest("earlier.id", "later.id").alias("case_b"),
            datediff("later.received_on", "earlier.received_on").alias("days_apart"),
        )
        .filter(col("days_apart") <= max_days_apart)
    )


def cluster_duplicates(rows: DataFrame) -> DataFrame:
    """Cluster the case ids connected by ``duplicate_of`` links, using each cluster's smallest id as ``master_id``.

    Links are undirected and may cross products. Links to ids not present in ``rows`` are ignored.
    """
    links = rows.filter(col(CASE_ID) != col(DUPLICATE_OF))
    links = materialize(links.select(CASE_ID, DUPLICATE_OF).distinct())
    known_ids = prefilter_by_keys(
        rows.select(col(CASE_ID).alias(DUPLICATE_OF)), links.select(DUPLICATE_OF)
    ).distinct()
    members = connected_components(
        skew_join(links, known_ids, [DUPLICATE_OF], "left_semi"), CASE_ID, DUPLICATE_OF
    )
    sizes = members.groupBy("root").agg(count("*").alias("cluster_size"))
    clusters = skew_join(members, sizes, ["root"])
    return clusters.select(
        col("node").alias(CASE_ID), col("root").alias("master_id"), "cluster_size"
    )
