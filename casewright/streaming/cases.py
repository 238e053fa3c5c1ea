"""Streaming jobs that process incoming adverse-event rows and workbooks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    now,
    size,
    struct,
    trunc,
    when,
)

from casewright.columns import CASE_ID, CASE_KEY, PRODUCT_KEY, ROW_SEQ, SERIOUS
from casewright.functions.fields import equals_ignore_case
from casewright.operators.cleaning import clean_events, conform_schema
from casewright.operators.ranking import rank_within_group
from casewright.operators.sizing import repartition_if_small
from casewright.scratch import materialized
from casewright.session import run_concurrently
from casewright.sinks.tables import AppendOnlyTable, SummaryTable, make_combiner
from casewright.sources.sheets import (
    get_invalid_files,
    validate_files,
    extract_valid_rows,
)
from casewright.sources.workbooks import decode_workbooks
from casewright.streaming.job import StreamJob, append_stateful_batch


def _combine_case_counts(counts: DataFrame) -> DataFrame:
    """Sum the count deltas per product. For a ``disputed`` case, keep the seriousness of its earliest row."""
    return counts.groupBy(*PRODUCT_KEY, "disputed", CASE_ID).agg(
        F.expr("sum(total_cases) AS total_cases"),
        F.expr(
            f"if(disputed, min_by(serious_cases, {ROW_SEQ}), sum(serious_cases)) AS serious_cases"
        ),
        F.min(ROW_SEQ).alias(ROW_SEQ),
    )


class CaseVolumeMonitor(StreamJob):
    """Incrementally maintains case counts per product.

    The state store holds a few aggregates per case, and each batch writes only its deltas. A case whose rows all
    agree on seriousness counts towards its product's totals. Once they conflict, a late row could change the result
    either way, so the case is subtracted from the serious total and tracked in its own record, which later batches
    supersede.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = SummaryTable(spark, f"{folder}/counts", _combine_case_counts)

    def prepare(self, events: DataFrame) -> DataFrame:
        # In a streaming query, now() is the time the batch was planned, and it does not change when the batch is retried.
        def first_and_last_seen(condition: str) -> Column:
            batch_time = when(F.expr(condition), now())
            return array_compact(array(F.min(batch_time), F.max(batch_time)))

        def seen_before(timestamps_col: str) -> Column:
            return size(array_remove(timestamps_col, now())) > 0

        cases = (
            clean_events(events)
            .groupBy(*CASE_KEY)
            .agg(
                F.min(ROW_SEQ).alias(ROW_SEQ),
                min_by("is_serious", ROW_SEQ).alias("first_is_serious"),
                first_and_last_seen("is_serious").alias("serious_at"),
                first_and_last_seen("NOT is_serious").alias("other_at"),
            )
        )
        flags = {f"has_{kind}": size(f"{kind}_at") > 0 for kind in ("serious", "other")}
        return cases.withColumns(
            flags
            | {
                f"had_{kind}": seen_before(f"{kind}_at")
                for kind in ("serious", "other")
            }
        )

    def store(self, updated_cases: DataFrame, batch: str) -> None:
        stack_expr = f"""
            stack(
                2,
                false, NULL, int(NOT (had_serious OR had_other)),
                    int(has_serious AND NOT has_other) - int(had_serious AND NOT had_other),
                true, {CASE_ID}, 0, int(first_is_serious)
            ) AS (disputed, {CASE_ID}, total_cases, serious_cases)
        """
        deltas = updated_cases.selectExpr(
            *PRODUCT_KEY,
            ROW_SEQ,
            "has_serious AND has_other AS rows_disagree",
            stack_expr,
        )
        append_stateful_batch(
            self.counts, deltas.filter("rows_disagree OR NOT disputed"), batch
        )

    def result(self) -> DataFrame:
        totals = make_combiner(PRODUCT_KEY, total_cases=F.sum, serious_cases=F.sum)(
            self.counts.read()
        )
        return totals.withColumn(
            "non_serious_cases", col("total_cases") - col("serious_cases")
        )


class SeriousCaseAlerts(StreamJob):
    """Maintains one alert per case that has a serious row. Serious rows without a case id are quarantined."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        combiner = make_combiner(
            [*PRODUCT_KEY, CASE_ID],
            first_serious_at=F.min,
            serious_rows=F.sum,
            death_reported=F.max,
        )
        self.alerts = SummaryTable(spark, f"{folder}/alerts", combiner)
        self.set_aside = AppendOnlyTable(spark, f"{folder}/without_case_id")

    def prepare(self, events: DataFrame) -> DataFrame:
        return conform_schema(events).filter(equals_ignore_case(SERIOUS, "serious"))

    def store(self, serious_events: DataFrame, batch: str) -> None:
        alerts = serious_events.filter(isnotnull(CASE_ID)).withColumns(
            {
                "first_serious_at": col("loaded_at"),
                "serious_rows": lit(1),
                "death_reported": equals_ignore_case("seriousnessdeath", "yes"),
            }
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.add(alerts, batch),
            lambda: self.set_aside.add(serious_events.filter(isnull(CASE_ID)), batch),
        )

    def raised_by(self, batch: str) -> DataFrame:
        """Return the alerts that the given batch created rather than updated, i.e. those that need a notification."""
        key_cols = [*PRODUCT_KEY, CASE_ID]
        batch_alerts = self.alerts.read_batch(batch)
        return batch_alerts.join(
            self.alerts.read_keys(batch_alerts.select(*key_cols), before=batch),
            key_cols,
            "left_anti",
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class QuarterlyReactions(StreamJob):
    """Maintains row counts per product, quarter of receipt and reaction. Late rows update their original quarter."""

    QUARTER = (*PRODUCT_KEY, "quarter_start")

    def __init__(self, spark: SparkSession, folder: str, top: int = 5):
        super().__init__(spark, folder)
        self.top = top
        self.counts = SummaryTable(
            spark,
            f"{folder}/counts",
            make_combiner([*self.QUARTER, "reaction"], row_count=F.sum),
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        with_quarter = clean_events(events).withColumn(
            "quarter_start", trunc("received_on", "quarter")
        )
        return with_quarter.dropna(subset=["quarter_start", "reaction"]).select(
            *self.QUARTER, "reaction"
        )

    def store(self, reactions: DataFrame, batch: str) -> None:
        self.counts.add(reactions.withColumn("row_count", lit(1)), batch)

    def result(self) -> DataFrame:
        """Return the most frequent reactions for each product and quarter."""
        ranked = rank_within_group(
            self.counts.read(), self.QUARTER, [desc("row_count"), "reaction"], self.top
        )
        return ranked.select(*self.QUARTER, "ord", "reaction", "row_count")


class WorkbookIntake(StreamJob):
    """Ingests the rows of incoming workbooks, quarantines invalid files, and records each file's status in a ledger."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rows = AppendOnlyTable(spark, f"{folder}/rows")
        self.quarantine = AppendOnlyTable(spark, f"{folder}/quarantine")
        self.ledger = AppendOnlyTable(spark, f"{folder}/ledger")

    def store(self, files: DataFrame, batch: str) -> None:
        with materialized(
            decode_workbooks(repartition_if_small(files, "file_id"))
        ) as sheets:
            ingested_rows, _ = run_concurrently(
                self.spark,
                lambda: self.rows.add(extract_valid_rows(sheets), batch),
                lambda: self.quarantine.add(get_invalid_files(sheets), batch),
            )
            aggs = {
                "rows_landed": count("*"),
                "cases_landed": count_distinct(struct(CASE_ID)),
            }
            counts = ingested_rows.groupBy("file_id").agg(
                *[expr.alias(name) for name, expr in aggs.items()]
            )
            ledger_entries = (
                validate_files(sheets)
                .join(counts, "file_id", "left")
                .fillna(0, list(aggs))
            )
            self.ledger.add(ledger_entries, batch)

    def result(self) -> DataFrame:
        return self.ledger.read().select(
            "file_id", "product", "status", "rows_landed", "cases_landed"
        )
