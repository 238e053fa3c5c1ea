"""Tests for persisted tables and outputs under replays, partial failures and reruns."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, raise_error, when

from casewright.columns import CASE_ID, PRODUCT_KEY
from casewright.filesystem import HadoopDirectory
from casewright.operators.cases import build_case_listing
from casewright.operators.cleaning import clean_events
from casewright.operators.facts import build_fact_table
from casewright.plans import publishing, stores
from casewright.scratch import (
    Workspace,
    materialize,
    materialized,
    scratch_scope,
    get_checkpoint_root,
)
from casewright.session import run_concurrently
from casewright.sinks import listings
from casewright.sinks.tables import (
    AppendOnlyTable,
    SummaryTable,
    UpsertTable,
    make_combiner,
)
from casewright.sinks.versions import get_current_output_path
from tests.builders import (
    read_json_lines,
    make_report_spec,
    make_string_df,
    table,
    collect_sorted_tuples,
    utc_datetime,
)


def with_failing_column(df, column):
    """Return the DataFrame with a column that raises an error when any non-null value is evaluated."""
    return df.withColumn(
        column, when(isnull(column), col(column)).otherwise(raise_error("stopped"))
    )


def test_intermediate_results_are_written_to_checkpoint_root(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert get_checkpoint_root(spark).removeprefix("file:") in file
    with materialized(spark.range(3, numPartitions=1)) as materialized_df:
        path = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert path.exists()
    assert not path.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_checkpoint_root(cluster_session) == "hdfs:///shared"


def test_batch_append_is_idempotent_across_restarts(spark, tmp_path):
    AppendOnlyTable(spark, tmp_path).add(spark.range(2), "monday")
    assert collect_sorted_tuples(
        AppendOnlyTable(spark, tmp_path).add(spark.range(9), "monday")
    ) == [(0,), (1,)]
    assert AppendOnlyTable(spark, tmp_path).read().count() == 2


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, tmp_path):
    upsert_table = UpsertTable(spark, tmp_path, ["key"], fold_after=3)
    expected = {}
    for step, keys in enumerate(
        [["a", "a", None], ["b"], ["a", "b"], [None, "c", "c"], [], ["c"]]
    ):
        upsert_table.add(make_string_df(spark, key=keys, value=[str(step)] * len(keys)))
        expected |= {key: [(key, str(step))] * keys.count(key) for key in keys}
        assert sorted(collect_sorted_tuples(upsert_table.read()), key=str) == sorted(
            sum(expected.values(), []), key=str
        )
    assert len(list(tmp_path.glob("*-full"))) == 1


def test_summary_table_reads_state_before_given_batch(spark, tmp_path):
    summary_table = SummaryTable(
        spark, tmp_path, make_combiner(["key"], n=F.sum), fold_after=2
    )
    for batch in ("one", "two", "three", "two"):
        summary_table.add(
            make_string_df(spark, key=["a", "a", "b"]).withColumn("n", lit(1)), batch
        )
    assert collect_sorted_tuples(summary_table.read()) == [("a", 6), ("b", 3)]
    history = [
        collect_sorted_tuples(
            summary_table.read_keys(make_string_df(spark, key=["a"]), before)
        )
        for before in ("one", "three")
    ]
    assert history == [[], [("a", 4)]]


def test_case_store_handles_late_versions_replays_and_failed_merge(spark, tmp_path):
    newer_df = table(
        spark,
        "icsr_rows",
        [{"row_seq": 1, "receiptdate": "20240301", "serious": "serious"}],
    )
    older_df = table(
        spark,
        "icsr_rows",
        [
            {
                "row_seq": 2,
                "receiptdate": "20240101",
                "loaded_at": utc_datetime(2025, 1, 1),
            }
        ],
    )

    def read_state():
        cases = stores.CaseStore(spark, tmp_path).read()
        return collect_sorted_tuples(
            cases.select("row_seq", "version_date", "serious", "rows_seen")
        )

    stores.CaseStore(spark, tmp_path).merge(newer_df, "first")
    with pytest.raises(Exception, match="stopped"):
        stores.CaseStore(spark, tmp_path).merge(
            with_failing_column(materialize(older_df), "receiptdate"), "second"
        )
    assert read_state() == [(1, date(2024, 3, 1), "serious", 1)]
    for _ in range(2):
        stores.CaseStore(spark, tmp_path).merge(older_df, "second")
        assert read_state() == [(1, date(2024, 3, 1), "serious", 2)]


def test_load_is_identified_by_content_as_well_as_name(spark, tmp_path):
    rows = table(spark, "icsr_rows", [{"id": "1"}, {"id": "1"}])
    stores.CaseStore(spark, tmp_path).merge(rows.filter("row_seq = 1"), "monday")
    stores.CaseStore(spark, tmp_path).merge(rows.filter("row_seq = 1"), "monday.again")
    with pytest.raises(ValueError, match="monday"):
        stores.CaseStore(spark, tmp_path).merge(rows, "monday")
    assert collect_sorted_tuples(
        stores.CaseStore(spark, tmp_path).read().select("rows_seen")
    ) == [(1,)]


def test_opening_table_skips_existence_checks_for_committed_batches(
    spark, tmp_path, monkeypatch
):
    for batch in ("one", "two"):
        AppendOnlyTable(spark, tmp_path).add(spark.range(1), batch)
    monkeypatch.delattr(HadoopDirectory, "contains")
    assert AppendOnlyTable(spark, tmp_path).batches() == ["one", "two"]


def test_small_upserts_do_not_trigger_compaction_of_large_table(spark, tmp_path):
    upsert_table = UpsertTable(spark, tmp_path, ["id"], fold_after=2)
    upsert_table.replace(spark.range(100_000))
    for _ in range(2):
        upsert_table.add(spark.range(1))
    assert len(list(tmp_path.glob("*-full"))) == 1


def test_workspace_deletes_tables_on_replace_and_on_exit(spark):
    with Workspace() as workspace:
        first_df = workspace.store(spark.range(3, numPartitions=1))
        second_df = workspace.store(first_df.filter("id > 0"), replacing=first_df)
        paths = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (first_df, second_df)
        ]
        assert [path.exists() for path in paths] == [False, True]
    assert not paths[1].exists()


def test_scratch_scope_deletes_tables_materialized_concurrently(spark):
    with scratch_scope():
        (materialized_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3, numPartitions=1))
        )
        path = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert path.exists()
    assert not path.exists()


def test_merging_delivered_files_is_idempotent(spark, tmp_path):
    store = stores.CurrentCaseStore(spark, tmp_path)
    store.start_from(
        table(
            spark,
            "icsr_rows",
            [{"id": "1", "receiptdate": "20240301"}, {"id": "2"}, {"id": "4"}],
        )
    )
    # The second file is deliberately unreadable.
    contents = [
        b"safetyreportid,receiptdate\n1,junk\n2,\n3,20240101\n,20240101\n5,6,7\n",
        b"\xff",
    ]
    files = table(spark, "csv_files", [{"content": content} for content in contents])
    assert collect_sorted_tuples(store.merge(files).select(CASE_ID, "action")) == [
        ("1", "stale"),
        ("2", "updated"),
        ("3", "inserted"),
    ]
    quarantine_dir = Path(get_current_output_path(spark, store.quarantine))
    assert [
        len(read_json_lines(quarantine_dir / kind))
        for kind in ("files", "records", "rows")
    ] == [1, 1, 1]
    merged = collect_sorted_tuples(store.read())
    store.merge(files)
    assert (
        collect_sorted_tuples(stores.CurrentCaseStore(spark, tmp_path).read()) == merged
        and len(merged) == 4
    )


def test_refresh_rewrites_only_affected_products_and_removes_stale_facts(
    spark, tmp_path
):
    rows = [
        {"product": "A", "sex": "late but first"},
        {"product": "A", "sex": "displaced"},
        {"product": "B"},
    ]
    rows = materialize(table(spark, "icsr_rows", rows))
    store = stores.FactStore(spark, tmp_path)
    late_rows = rows.filter("row_seq = 1")
    store.build(rows.filter("row_seq > 1"))
    initial_facts = collect_sorted_tuples(store.read())
    with pytest.raises(Exception, match="stopped"):
        store.refresh(with_failing_column(rows, "patient_patientsex"), late_rows)
    assert (
        collect_sorted_tuples(stores.FactStore(spark, tmp_path).read()) == initial_facts
    )
    expected = collect_sorted_tuples(
        build_fact_table(rows, PRODUCT_KEY).withColumn(
            "refreshed", col("product") == "A"
        )
    )
    for _ in range(2):
        store.refresh(rows, late_rows)
        assert collect_sorted_tuples(store.read()) == expected
    assert collect_sorted_tuples(
        spark.read.parquet(get_current_output_path(spark, tmp_path))
        .select("product")
        .distinct()
    ) == [("A",)]


def test_merging_retries_is_idempotent(spark, tmp_path):
    store = stores.DraftStore(spark, tmp_path)
    store.start_from(table(spark, "draft_sections", [{"text": ""}, {"text": "Fine."}]))
    replies = [
        {"draft_id": draft_id, "status_code": 200, "reply_text": " Mended. "}
        for draft_id in (1, 2, 9)
    ]
    for _ in range(2):
        store.merge_retries(table(spark, "retry_calls", replies))
        texts = store.read().select("draft_id", "generated_text", "call_id")
        assert collect_sorted_tuples(texts) == [(1, "Mended.", 1), (2, "Fine.", None)]
        assert collect_sorted_tuples(store.unknown_calls.read().select("draft_id")) == [
            (9,)
        ]


def test_product_listing_read_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path
):
    products = ["", "5 mg/ml 0.5%", *"abcdefgh"]
    events = clean_events(
        table(
            spark,
            "icsr_rows",
            [{"product": product, "id": product} for product in products],
        )
    )
    listings.write_case_listing(build_case_listing(events, PRODUCT_KEY), tmp_path)
    for product in products[:2]:
        listing = listings.read_case_listing(spark, tmp_path, product)
        assert collect_sorted_tuples(listing.select("product", CASE_ID)) == [
            (product, product)
        ]
    plan = listing._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(product" in plan


def test_documents_are_named_by_run_and_report_type(spark, tmp_path):
    report_ids = ["../a b", "x" * 300, "GONE"]
    drafts = table(
        spark,
        "draft_sections",
        [
            {"run_id": 7, "report_id": report_id, "text": "é\r\n"}
            for report_id in report_ids
        ],
    )
    publishing.write_documents(
        drafts,
        table(
            spark,
            "report_specs",
            [make_report_spec(report_id, []) for report_id in report_ids[:2]],
        ),
        tmp_path,
    )
    output_dir = Path(get_current_output_path(spark, tmp_path))
    assert len(list((output_dir / "reports").iterdir())) == 2
    assert (
        output_dir / "reports" / "7,..%2Fa+b.md"
    ).read_bytes() == "# ../A B\n\n## Part 1\né\r\n\n".encode()
    paths = {
        entry["report_id"]: tmp_path / entry["path"]
        for entry in read_json_lines(output_dir / "index")
    }
    assert paths["x" * 300].read_text().startswith("# Xxx")
    assert read_json_lines(output_dir / "without_spec") == [
        {"run_id": 7, "report_id": "GONE"}
    ]


def test_report_that_no_longer_passes_is_withdrawn_from_next_output(spark, tmp_path):
    specs = table(spark, "report_specs", [make_report_spec("PERIODIC", [])])
    drafts = table(
        spark,
        "draft_sections",
        [{"text": text, "packet": "[3]"} for text in ("3 cases", "4 cases")],
    )

    def publish(current_drafts):
        publishing.publish_passing(current_drafts, specs, tmp_path)
        output_dir = Path(get_current_output_path(spark, tmp_path))
        held_df = spark.read.parquet(str(output_dir / "held")).select("status")
        return [
            path.name for path in (output_dir / "reports").iterdir()
        ], collect_sorted_tuples(held_df)

    assert publish(drafts.filter("draft_id = 1")) == (["1,PERIODIC.md"], [])
    assert publish(drafts) == ([], [("ungrounded",)])
    withdrawn = read_json_lines(
        tmp_path / (tmp_path / "_CURRENT").read_text().strip() / "withdrawn"
    )
    assert withdrawn == [
        {
            "run_id": 1,
            "report_id": "PERIODIC",
            "path": "v000001-full/reports/1,PERIODIC.md",
        }
    ]


def test_drafts_with_exhausted_retries_are_listed(spark, tmp_path):
    drafts = table(spark, "draft_sections", [{"text": "Fine."}, {"text": "4 cases"}])
    publishing.resolve_redrafts(
        drafts,
        table(spark, "retry_calls", [{"draft_id": 2, "status_code": 429}]),
        tmp_path,
    )
    assert read_json_lines(
        Path(get_current_output_path(spark, tmp_path), "exhausted")
    ) == [{"draft_id": 2, "rounds": 1}]
