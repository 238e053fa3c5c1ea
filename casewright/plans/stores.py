"""Persistent tables maintained by incremental loads. Every step is atomic and idempotent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from casewright.columns import (
    CASE_ID,
    CASE_KEY,
    PRODUCT_KEY,
    REACTION,
    ROW_SEQ,
    SERIOUS,
    VERSION_RECEIVED,
)
from casewright.functions.fields import to_utc_date, utc_midnight
from casewright.operators.cases import (
    VERSION_ORDER,
    get_latest_versions,
    with_version_date,
)
from casewright.operators.facts import build_fact_table
from casewright.operators.joins import null_safe_join, prefilter_by_keys
from casewright.operators.ranking import keep_last
from casewright.operators.retries import find_orphan_calls, get_successful_retries
from casewright.scratch import materialize, scratch_scope
from casewright.session import run_concurrently
from casewright.sinks.files import write_json
from casewright.sinks.tables import SummaryTable, UpsertTable, make_combiner
from casewright.sinks.versions import replacing_output
from casewright.sources.csv_files import decode_csv
from casewright.sources.sheets import (
    get_invalid_files,
    get_invalid_records,
    extract_valid_rows,
)


def split_into_yearly_loads(rows: DataFrame) -> list[tuple[str, DataFrame]]:
    """Split rows into named loads, one per UTC year of ``loaded_at``, oldest first. Always returns at least one."""
    years = sorted(rows.agg(collect_set(F.year(to_utc_date("loaded_at")))).first()[0])
    loaded_at = col("loaded_at")
    return [
        (
            f"year-{year}",
            rows.filter(
                (loaded_at >= utc_midnight(year)) & (loaded_at < utc_midnight(year + 1))
            ),
        )
        for year in years
    ] or [("empty", rows)]


def _checksum(rows: DataFrame) -> str:
    """Compute an order-independent checksum from the row count and the sum of the row hashes."""
    row_count, hash_sum = rows.agg(
        count("*"), F.sum(xxhash64(*rows.columns).cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


class CaseStore:
    """The latest version of each case, with its loaded row count and first and last load times.

    Merges are order-independent, so a late-arriving old version never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        combiner = make_combiner(
            CASE_KEY,
            newest=F.max,
            rows_seen=F.sum,
            first_loaded_at=F.min,
            last_loaded_at=F.max,
        )
        self._table = SummaryTable(spark, folder, combiner)

    def merge(self, rows: DataFrame, load_name: str) -> None:
        """Merge one load of raw rows. Merging the same load again, under any name, is a no-op.

        Reusing a load name for different rows raises ``ValueError``: merging would double-count some rows, and
        skipping would lose the rest.
        """
        checksum = _checksum(
            rows.select(ROW_SEQ, *CASE_KEY, "loaded_at", VERSION_RECEIVED, SERIOUS)
        )
        checksums_by_load = {
            name: digest
            for digest, _, name in (
                batch.partition(".") for batch in self._table.batches()
            )
        }
        if checksums_by_load.get(load_name, checksum) != checksum or self._table.holds(
            load_name
        ):
            raise ValueError(
                f"A load named {load_name!r} was merged before, and is not known to have had these rows"
            )
        if checksum in checksums_by_load.values():
            return
        summary_cols = {
            "newest": struct(*VERSION_ORDER, SERIOUS),
            "rows_seen": lit(1),
            "first_loaded_at": col("loaded_at"),
            "last_loaded_at": col("loaded_at"),
        }
        self._table.add(
            with_version_date(rows).withColumns(summary_cols), f"{checksum}.{load_name}"
        )

    def read(self) -> DataFrame:
        load_stats_cols = ["rows_seen", "first_loaded_at", "last_loaded_at"]
        cases = self._table.read().select("*", "newest.*")
        return cases.select(
            ROW_SEQ, *PRODUCT_KEY, CASE_ID, "version_date", SERIOUS, *load_stats_cols
        )


class CurrentCaseStore:
    """A table of current cases, upserted from incoming CSV files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = UpsertTable(spark, f"{folder}/cases", CASE_KEY)
        self.quarantine = f"{folder}/quarantine"

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with the latest version of each case in the ingested rows."""
        cases = get_latest_versions(rows, PRODUCT_KEY, [SERIOUS, REACTION]).drop(
            ROW_SEQ
        )
        self._table.replace(cases.withColumn("file_id", lit(None).cast("long")))

    def merge(self, files: DataFrame) -> DataFrame:
        """Upsert the latest incoming row for each case, and return the ``action`` taken for each incoming case.

        An incoming row replaces the stored one unless it is older, in which case it is marked 'stale'. Invalid
        input is written to a new version of the ``quarantine`` folder.
        """
        sheets = materialize(decode_csv(files))
        incoming = extract_valid_rows(
            sheets, [CASE_ID, VERSION_RECEIVED, SERIOUS, REACTION]
        )
        dated_rows = with_version_date(incoming.filter(isnotnull(CASE_ID))).drop(
            VERSION_RECEIVED
        )
        candidates = keep_last(
            dated_rows, CASE_KEY, ["version_date", "file_id", "row_no"]
        ).drop("row_no")
        missing_id_rows = (
            extract_valid_rows(sheets)
            .filter(isnull(CASE_ID))
            .withColumn("reason", lit("the row has no case id"))
        )
        with replacing_output(self._spark, self.quarantine) as folder:
            candidates, *_ = run_concurrently(
                self._spark,
                lambda: materialize(candidates),
                lambda: write_json(get_invalid_files(sheets), f"{folder}/files"),
                lambda: write_json(get_invalid_records(sheets), f"{folder}/records"),
                lambda: write_json(missing_id_rows, f"{folder}/rows"),
            )

        existing = self.read().select(*CASE_KEY, struct("version_date").alias("stored"))
        existing = prefilter_by_keys(existing, candidates.select(*CASE_KEY))
        # Compare as structs so that a null date sorts before every date and equals another null.
        action = (
            when(isnull("stored"), "inserted")
            .when(struct("version_date") >= col("stored"), "updated")
            .otherwise("stale")
        )
        classified = materialize(
            null_safe_join(candidates, existing, CASE_KEY, "left")
            .withColumn("action", action)
            .drop("stored")
        )
        self._table.add(classified.filter("action != 'stale'").drop("action"))
        return classified.select(*CASE_KEY, "action")

    def read(self) -> DataFrame:
        return self._table.read()


class FactStore:
    """The fact table, refreshed incrementally by scope. ``refreshed`` marks facts recomputed by a later load."""

    def __init__(
        self, spark: SparkSession, folder: str, by: Sequence[str] = PRODUCT_KEY
    ):
        self.by = list(by)
        self._table = UpsertTable(spark, folder, by)

    def build(self, rows: DataFrame, scopes: DataFrame | None = None) -> None:
        """Rebuild the entire fact table."""
        self._table.replace(
            build_fact_table(rows, self.by, scopes).withColumn("refreshed", lit(False))
        )

    @scratch_scope()
    def refresh(self, all_rows: DataFrame, new_rows: DataFrame) -> None:
        """Replace all facts for the scopes present in ``new_rows``.

        Facts are recomputed from ``all_rows`` (both old and new). A late-arriving row can become the first row of
        its case, so counts are not additive.
        """
        affected_scopes = materialize(new_rows.select(*self.by).distinct())
        self._table.add(
            self.facts_of(all_rows, affected_scopes).withColumn("refreshed", lit(True))
        )

    def facts_of(self, rows: DataFrame, scopes: DataFrame) -> DataFrame:
        """Compute facts for the given scopes, filtering out other rows before deduplication and aggregation."""
        return build_fact_table(
            prefilter_by_keys(rows, scopes, spread_by=[ROW_SEQ]), self.by, scopes
        )

    def read(self) -> DataFrame:
        return self._table.read()


class DraftStore:
    """A table of drafts in which successful retries replace failed texts. ``call_id`` identifies the retry used."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, f"{folder}/drafts", ["draft_id"])
        self.unknown_calls = UpsertTable(spark, f"{folder}/unknown_calls", ["call_id"])

    def start_from(self, drafts: DataFrame) -> None:
        self._table.replace(drafts.withColumn("call_id", lit(None).cast("long")))

    @scratch_scope()
    def merge_retries(self, calls: DataFrame) -> None:
        """Apply successful retries to failed drafts, and record calls with no matching draft in ``unknown_calls``."""
        drafts = self.read()
        run_concurrently(
            calls.sparkSession,
            lambda: self._table.add(
                get_successful_retries(drafts.drop("call_id"), calls)
            ),
            lambda: self.unknown_calls.add(find_orphan_calls(drafts, calls)),
        )

    def read(self) -> DataFrame:
        return self._table.read()
