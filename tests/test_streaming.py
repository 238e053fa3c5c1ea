"""Tests that streaming jobs give the same result regardless of arrival order or micro-batch replays."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from casewright.sinks.tables import SummaryTable
from casewright.streaming.cases import (
    CaseVolumeMonitor,
    QuarterlyReactions,
    SeriousCaseAlerts,
    WorkbookIntake,
)
from casewright.streaming.drafts import (
    CallFailureMonitor,
    GroundingAlerts,
    PublishGate,
    ReviewTurnaround,
)
from casewright.streaming.job import ReplaySource, replay
from tests.builders import (
    make_arrow_table,
    make_report_spec,
    table,
    collect_sorted_tuples,
    utc_datetime,
    workbook,
)


class StreamRestartHarness:
    """Deliver rows to a streaming job, simulating a crash and restart just before each micro-batch commits."""

    def __init__(self, spark, folder: Path, job_factory, *table_names: str):
        self.spark = spark
        self.folder = folder
        self.tables = table_names
        self.new_job = lambda: job_factory(spark, str(folder / "job"))
        self.batches = 0

    def deliver(self, *rows_by_table: list[dict]):
        streams = []
        for name, rows in zip(self.tables, rows_by_table):
            batch_df = table(self.spark, name, rows)
            batch_df.write.mode("append").parquet(str(self.folder / name))
            streams.append(
                self.spark.readStream.schema(batch_df.schema).parquet(
                    str(self.folder / name)
                )
            )
        self.new_job().catch_up(*streams)
        for commit_file in (self.folder / "job" / "checkpoint" / "commits").glob(
            f"*{self.batches}*"
        ):
            commit_file.unlink()
        self.batches += 1
        job = self.new_job()
        job.catch_up(*streams)
        return job


def test_late_arriving_first_row_updates_case_seriousness(spark, tmp_path):
    harness = StreamRestartHarness(spark, tmp_path, CaseVolumeMonitor, "icsr_rows")
    assert collect_sorted_tuples(
        harness.deliver([{"row_seq": 5, "serious": "serious"}]).result()
    ) == [("P", 1, 1, 0)]
    assert collect_sorted_tuples(
        harness.deliver([{"row_seq": 9}, {"row_seq": 8, "id": "2"}]).result()
    ) == [("P", 2, 1, 1)]
    assert collect_sorted_tuples(harness.deliver([{"row_seq": 1}]).result()) == [
        ("P", 2, 0, 2)
    ]
    assert collect_sorted_tuples(
        harness.deliver([{"row_seq": 0, "serious": "serious"}]).result()
    ) == [("P", 2, 1, 1)]


def test_alerts_once_per_case_and_quarantines_rows_without_id(spark, tmp_path):
    harness = StreamRestartHarness(spark, tmp_path, SeriousCaseAlerts, "icsr_rows")
    serious_row = {"id": "1", "serious": "serious"}
    harness.deliver(
        [
            serious_row,
            serious_row | {"id": None},
            {"id": "2", "seriousnessdeath": "yes"},
        ]
    )
    job = harness.deliver(
        [
            serious_row
            | {"seriousnessdeath": "YES", "loaded_at": utc_datetime(2020, 6, 1)}
        ]
    )
    alerts = job.result().selectExpr(
        "safetyreportid", "year(first_serious_at)", "serious_rows", "death_reported"
    )
    assert collect_sorted_tuples(alerts) == [("1", 2020, 2, True)]
    assert [job.raised_by(batch).count() for batch in ("batch-0", "batch-1")] == [1, 0]
    assert collect_sorted_tuples(job.set_aside.read().select("row_seq")) == [(2,)]


def test_late_rows_update_earlier_quarter(spark, tmp_path):
    harness = StreamRestartHarness(
        spark, tmp_path, lambda *args: QuarterlyReactions(*args, top=1), "icsr_rows"
    )
    harness.deliver(
        [
            {"receivedate": "20200331", "reaction": "Cough"},
            {"receivedate": "20250101", "reaction": "Cough"},
        ]
    )
    assert collect_sorted_tuples(
        harness.deliver([{"receivedate": "20200101", "reaction": "Rash"}] * 2).result()
    ) == [
        ("P", date(2020, 1, 1), 1, "Rash", 2),
        ("P", date(2025, 1, 1), 1, "Cough", 1),
    ]


def test_each_workbook_is_ingested_exactly_once(spark, tmp_path):
    files = [
        {"content": workbook([["safetyreportid"], [1], [1], ["NA"]])},
        {"content": b""},
    ]
    job = StreamRestartHarness(
        spark, tmp_path, WorkbookIntake, "workbook_files"
    ).deliver(files)
    assert collect_sorted_tuples(job.result()) == [
        (1, "P", "ok", 3, 2),
        (2, "P", "unreadable", 0, 0),
    ]
    assert (job.rows.read().count(), job.quarantine.read().count()) == (3, 1)


def test_audits_every_draft_and_alerts_only_on_failures(spark, tmp_path):
    job = StreamRestartHarness(
        spark, tmp_path, GroundingAlerts, "draft_sections"
    ).deliver([{"text": "Fine."}, {"text": "7"}, {}])
    assert collect_sorted_tuples(job.result().select("draft_id", "reason")) == [
        (2, "ungrounded"),
        (3, "generation_error"),
    ]
    assert job.audit.read().count() == 3


def test_newer_draft_revokes_release_but_older_draft_does_not(spark, tmp_path):
    specs = table(spark, "report_specs", [make_report_spec("PERIODIC", [], [])])
    harness = StreamRestartHarness(
        spark, tmp_path, lambda *args: PublishGate(*args, specs), "draft_sections"
    )

    def deliver_and_get_status(*drafts):
        rows = [
            dict(zip(("draft_id", "section_ord", "text"), draft)) for draft in drafts
        ]
        return collect_sorted_tuples(
            harness.deliver(rows).result().select("status", "markdown")
        )

    assert deliver_and_get_status((5, 2, "Two.")) == [("waiting", None)]
    assert deliver_and_get_status((6, 1, "One."), (1, 2, "7")) == [
        ("released", "# Periodic\n\n## Part 1\nOne.\n\n## Part 2\nTwo.\n")
    ]
    assert deliver_and_get_status((9, 2, "7")) == [("held", None)]


def test_calls_are_deduplicated_across_batches(spark, tmp_path):
    harness = StreamRestartHarness(spark, tmp_path, CallFailureMonitor, "retry_calls")
    rate_limited_call = {"call_id": 1, "status_code": 429}
    harness.deliver([rate_limited_call, rate_limited_call])
    job = harness.deliver(
        [
            rate_limited_call,
            {"call_id": 2, "status_code": 200, "reply_text": ""},
            {"call_id": 3},
        ]
    )
    assert collect_sorted_tuples(job.result().drop("first_limited_at")) == [
        ("(none)", date(2024, 6, 1), 3, 1, 1, 1)
    ]


def test_review_turnaround_handles_out_of_order_and_duplicate_decisions(
    spark, tmp_path
):
    harness = StreamRestartHarness(
        spark, tmp_path, ReviewTurnaround, "draft_sections", "review_decisions"
    )
    decision = {
        "review_id": 1,
        "draft_id": 1,
        "decision": "approve",
        "decided_at": utc_datetime(2024, 6, 1, 0, 0, 5, 999_999),
    }
    assert harness.deliver([], [decision]).result().isEmpty()
    harness.deliver([{"draft_id": 1}], [decision | {"review_id": 2}])
    job = harness.deliver([], [decision, decision | {"review_id": 3}])
    assert collect_sorted_tuples(job.result().select("review_id", "wait_seconds")) == [
        (1, 5),
        (2, 5),
        (3, 5),
    ]


def test_running_job_consumes_source_and_compacts_tables(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for row_seq in range(4):
        rows = make_arrow_table(
            "icsr_rows",
            [{"row_seq": row_seq, "receivedate": "20240101", "reaction": "Rash"}],
        )
        pq.write_table(rows, input_dir / f"{row_seq}.parquet")
    reader = spark.readStream.schema(table(spark, "icsr_rows", []).schema).option(
        "maxFilesPerTrigger", 1
    )
    job = QuarterlyReactions(spark, str(tmp_path / "job"))
    job.counts = SummaryTable(spark, job.counts.path, job.counts.combine, fold_after=2)
    query = job.start(reader.parquet(str(input_dir)), processingTime="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.result().select("row_count")) == [(4,)]
    assert len(list((tmp_path / "job" / "counts").glob("*-full"))) == 1


def test_replay_rejects_job_with_existing_checkpoint(spark, tmp_path):
    (tmp_path / "checkpoint").mkdir()
    with pytest.raises(ValueError, match="twice"):
        replay(
            CaseVolumeMonitor(spark, str(tmp_path)),
            ReplaySource(table(spark, "icsr_rows", []), "loaded_at"),
        )


@pytest.mark.parametrize("name", ["case volume", "publish gate", "turnaround"])
def test_batch_does_not_read_output_of_earlier_batches(spark, tmp_path, name):
    specs = table(spark, "report_specs", [make_report_spec("PERIODIC", [])])
    job_factory, table_names = {
        "case volume": (CaseVolumeMonitor, ["icsr_rows"]),
        "publish gate": (lambda *args: PublishGate(*args, specs), ["draft_sections"]),
        "turnaround": (ReviewTurnaround, ["draft_sections", "review_decisions"]),
    }[name]
    job = job_factory(spark, str(tmp_path / "job"))
    original_contents = {}
    for batch_number in (1, 2):
        row_by_table = {
            "icsr_rows": {"row_seq": batch_number},
            "draft_sections": {"draft_id": batch_number, "text": "Fine."},
            "review_decisions": {"review_id": 1, "draft_id": 1, "decision": "approve"},
        }
        streams = []
        for table_name in table_names:
            batch_df = table(spark, table_name, [row_by_table[table_name]])
            batch_df.write.mode("append").parquet(str(tmp_path / table_name))
            streams.append(
                spark.readStream.schema(batch_df.schema).parquet(
                    str(tmp_path / table_name)
                )
            )
        # Corrupt the earlier output files while the batch runs so that any attempt to read them fails.
        original_contents = {
            path: path.read_bytes() for path in (tmp_path / "job").rglob("*.parquet")
        }
        for path in original_contents:
            path.write_bytes(b"unreadable")
        job.catch_up(*streams)
        for path, content in original_contents.items():
            path.write_bytes(content)
    assert original_contents and job.result().count() == 1


def test_missing_checkpoint_raises_instead_of_dropping_new_rows_as_replays(
    spark, tmp_path
):
    job = GroundingAlerts(spark, str(tmp_path))
    job.store(table(spark, "draft_sections", [{}]), "batch-0")
    with pytest.raises(ValueError, match="lost its checkpoint"):
        job.catch_up()
