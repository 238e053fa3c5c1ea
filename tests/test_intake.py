"""Tests for ingesting files from input directories. All malformed files are synthetic test data."""

from datetime import date
from pathlib import Path

import pytest

from casewright.columns import CASE_ID, REACTION
from casewright.filesystem import UnsupportedFileSystemError
from casewright.operators.analyses import case_volume
from casewright.operators.cleaning import clean_events
from casewright.plans import intake
from casewright.plans.reporting import plant_figure
from casewright.session import derive_session
from casewright.sinks.documents import LAYOUT_SETTING
from casewright.sinks.versions import get_current_output_path
from casewright.sources.csv_files import decode_csv, read_csv_export
from casewright.sources.deliveries import read_folder, unpack_archive
from casewright.sources.sheets import validate_files, extract_valid_rows
from casewright.sources.workbooks import decode_workbooks
from tests.builders import (
    RawCell,
    read_json_lines,
    make_report_spec,
    table,
    collect_sorted_tuples,
    workbook,
)


@pytest.fixture
def drop(tmp_path):
    input_dir = tmp_path / "drop box é"
    (input_dir / "Gel 5%+").mkdir(parents=True)
    sheet = [
        [" SafetyReportID", "receivedate", "serious"],
        [7, date(2024, 1, 5), "serious"],
        [],
        [7, 20240301, "no"],
    ]
    (input_dir / "Gel 5%+" / "export (1).xlsx").write_bytes(workbook(sheet))
    (input_dir / "Gel 5%+" / "empty.xlsx").write_bytes(b"")
    (input_dir / "Syrup.xlsx").write_bytes(workbook([["serious"]]))
    (input_dir / "notes.txt").write_text("not a delivery")
    return str(input_dir)


def test_ingest_folder_loads_valid_files_and_quarantines_invalid_files(
    spark, drop, tmp_path
):
    ingested_df = intake.ingest_folder(spark, drop, "xlsx", tmp_path / "out")
    assert collect_sorted_tuples(
        ingested_df.select("product", "row_no", CASE_ID, "receivedate")
    ) == [
        ("Gel 5%+", 1, "7", "2024-01-05"),
        ("Gel 5%+", 3, "7", "20240301"),
    ]
    output_dir = Path(get_current_output_path(spark, tmp_path / "out"))
    quarantined = read_json_lines(output_dir / "quarantined_files")
    assert sorted(
        (row["product"], row["file_name"], row["status"]) for row in quarantined
    ) == [
        ("Gel 5%+", "empty.xlsx", "unreadable"),
        ("Syrup", "Syrup.xlsx", "no_case_id"),
        ("notes", "notes.txt", "unreadable"),
    ]
    (valid_file,) = (
        spark.read.parquet(str(output_dir / "files")).filter("status = 'ok'").collect()
    )
    assert (
        len(valid_file.missing_columns) == 11
        and "occurcountry" in valid_file.missing_columns
    )


def test_run_folder_reports_generates_reports_from_workbooks(spark, drop, tmp_path):
    specs_df = table(
        spark, "report_specs", [make_report_spec("PERIODIC", ["case_volume"])]
    )
    (report,) = intake.run_folder_reports(
        spark, drop, specs_df, tmp_path / "out", lambda system, user: "Just 1."
    ).collect()
    output_dir = Path(get_current_output_path(spark, tmp_path / "out"))
    assert (
        output_dir / "reports" / f"{report.file_id}.md"
    ).read_text() == report.markdown
    assert (
        "January 05, 2024 to March 01, 2024\n\n---\n\n## Part 1\nJust 1.\n"
        in report.markdown
    )
    (audit_entry,) = read_json_lines(output_dir / "audit")
    assert (
        audit_entry["file_name"],
        audit_entry["evaluation"]["evidence_numbers_found"],
    ) == ("export (1).xlsx", ["0", "1"])
    assert len(read_json_lines(output_dir / "quarantine")) == 3


def test_analyse_folder_returns_summary_and_quarantines_skipped_files(
    spark, drop, tmp_path
):
    (summary,) = intake.analyse_folder(spark, drop, tmp_path / "out").collect()
    assert summary[2:] == ("January 05, 2024", "March 01, 2024", 1, 1, 0, "", "")
    assert (
        len(
            read_json_lines(
                Path(get_current_output_path(spark, tmp_path / "out"), "quarantine")
            )
        )
        == 3
    )


def test_unpack_archive_and_read_folder_round_trip(spark, tmp_path):
    files = [
        {"content": bytes(range(256))},
        {"content": b""},
        {"file_id": -3, "content": b"x"},
    ]
    archive_df = table(spark, "csv_files", files)
    restored_df = read_folder(
        spark, str(tmp_path), unpack_archive(archive_df, str(tmp_path), "csv")
    )
    assert collect_sorted_tuples(restored_df.select("file_id", "content")) == [
        (-3, b"x"),
        (1, bytes(range(256))),
        (2, None),
    ]


def test_decode_workbooks_handles_uncommon_cell_types(spark):
    expected_by_cell = {
        't="str"><f>A1</f><v>from a formula</v>': "from a formula",
        't="b"><v>1</v>': "TRUE",
        't="d"><v>2024-01-15T10:00:00</v>': "2024-01-15",
        't="inlineStr"><is><t>発疹</t><rPh><t>ほっしん</t></rPh></is>': "発疹",
        's="1"><v>59</v>': "1900-02-28",
        's="1"><v>20240115</v>': "20240115",
        's="3"><v>45306</v>': "45306",
    }
    files_df = table(
        spark,
        "workbook_files",
        [
            {
                "content": workbook(
                    [[CASE_ID], *[[RawCell(cell)] for cell in expected_by_cell]]
                )
            }
        ],
    )
    assert collect_sorted_tuples(
        extract_valid_rows(decode_workbooks(files_df)).select("row_no", CASE_ID)
    ) == list(enumerate(expected_by_cell.values(), 1))


def test_records_with_extra_fields_are_quarantined_without_renumbering_rows(
    spark, tmp_path
):
    files_df = table(
        spark,
        "csv_files",
        [{"content": b"safetyreportid,occurcountry\n1,NA\n2,FR,extra\n3\n"}],
    )
    ingested_df = intake.ingest(files_df, "csv", tmp_path, missing_markers=["NULL"])
    assert collect_sorted_tuples(
        ingested_df.select("row_no", CASE_ID, "occurcountry")
    ) == [(1, "1", "NA"), (3, "3", None)]
    (record,) = read_json_lines(
        Path(get_current_output_path(spark, tmp_path), "quarantined_records")
    )
    assert (record["row_no"], record["cells"]) == (
        2,
        ["2", "FR", "extra"],
    ) and "more fields" in record["reason"]


def test_decode_csv_does_not_truncate_large_files_or_fields(spark):
    long_field = 'said "no",\r\n' * 20_000
    lines = [
        "safetyreportid",
        *map(str, range(30_000)),
        '"' + long_field.replace('"', '""') + '"',
    ]
    files_df = table(spark, "csv_files", [{"content": "\r\n".join(lines).encode()}])
    assert collect_sorted_tuples(
        extract_valid_rows(decode_csv(files_df)).select("row_no", CASE_ID)
    ) == list(enumerate([*lines[1:-1], long_field], 1))


def test_read_csv_export_preserves_row_order_across_partitions(spark, tmp_path):
    lines = [
        f"{index % 100},{'serious' if index < 40 else 'NA'},{index}"
        for index in range(3_000)
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join([" SafetyReportID,Serious,line.no", *lines])
    )
    export_df = read_csv_export(
        derive_session(spark, {"spark.sql.files.maxPartitionBytes": "4096"}),
        str(tmp_path),
    )
    sorted_rows = export_df.orderBy("row_seq").collect()
    assert [row["line.no"] for row in sorted_rows] == list(map(str, range(3_000)))
    assert (
        len({row.row_seq.block for row in sorted_rows}) > 4
        and sorted_rows[-1].serious is None
    )
    assert collect_sorted_tuples(case_volume(clean_events(export_df))) == [
        (100, 40, 60)
    ]


def test_jobs_run_on_hadoop_only_file_system_when_layout_is_configured(
    spark, drop, tmp_path
):
    (tmp_path / "mounted").mkdir()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.made-up.link./data", (tmp_path / "mounted").as_uri()
    )
    specs_df = table(
        spark, "report_specs", [make_report_spec("PERIODIC", ["case_volume"])]
    )
    with pytest.raises(UnsupportedFileSystemError, match=LAYOUT_SETTING):
        intake.run_folder_reports(spark, drop, specs_df, "viewfs://made-up/data/out")
    configured_session = derive_session(spark, {LAYOUT_SETTING: "folders"})
    (report,) = intake.run_folder_reports(
        configured_session, drop, specs_df, "viewfs://made-up/data/out"
    ).collect()
    output_root = tmp_path / "mounted" / "out"
    (index_entry,) = read_json_lines(
        output_root / (output_root / "_CURRENT").read_text().strip() / "index"
    )
    (part_file,) = (output_root / index_entry["path"]).glob("part-*")
    assert part_file.read_text() == report.markdown


def test_ingest_folder_includes_hidden_and_unusually_named_files(spark, tmp_path):
    names = [
        "A/ok.xlsx",
        "A/_export.xlsx",
        "A/UPPER.XLSX",
        "_late/b.xlsx",
        "A/.hidden/x:[1]{y}",
        "A/b.xlsx._COPYING_",
    ]
    for name in names:
        (tmp_path / "drop" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / name).write_bytes(workbook([[CASE_ID], [name]]))
    ingested_df = intake.ingest_folder(
        spark, str(tmp_path / "drop"), "xlsx", tmp_path / "out"
    )
    assert collect_sorted_tuples(ingested_df.select(CASE_ID, "product")) == sorted(
        (name, name.partition("/")[0]) for name in names
    )


def test_run_folder_reports_by_type_writes_snapshot_adversarial_and_zero_case_reports(
    spark, tmp_path
):
    (tmp_path / "drop").mkdir()
    header = [CASE_ID, "serious", REACTION]
    (tmp_path / "drop" / "full.xlsx").write_bytes(
        workbook([header, [1, "serious", "Rash"], [2, "no", "Cough"]])
    )
    (tmp_path / "drop" / "nil.xlsx").write_bytes(workbook([header]))
    evidence_key_by_report = {
        "SNAPSHOT": "top_serious_reactions",
        "PLANTED": "case_volume",
        "PERIODIC": "case_volume",
        "OTHER": "x",
    }
    specs_df = table(
        spark,
        "report_specs",
        [
            make_report_spec(report_id, [key])
            for report_id, key in evidence_key_by_report.items()
        ],
    )
    common_args = spark, str(tmp_path / "drop"), specs_df, tmp_path / "out"
    intake.run_folder_reports_by_type(
        *common_args,
        list(evidence_key_by_report)[:3],
        generator_for={"PLANTED": plant_figure},
    )

    output_dir = Path(get_current_output_path(spark, tmp_path / "out"))
    index = read_json_lines(output_dir / "index")
    reports = {
        (entry["product"], entry["report_id"]): (
            output_dir.parent / entry["path"]
        ).read_text()
        for entry in index
    }
    assert len(reports) == 6
    assert (
        reports["full", "SNAPSHOT"]
        == "# Snapshot\n\n## Part 1\nMost reported serious reactions: “Rash” (1).\n"
    )
    zero_case_report = "# Periodic\n\n## Part 1\nCases received: 0 in total, 0 serious, 0 non-serious.\n"
    assert reports["nil", "PERIODIC"] == zero_case_report
    warnings = [
        (warning["report_id"], warning["unsupported_numbers"])
        for warning in read_json_lines(output_dir / "warnings")
    ]
    assert warnings == [("PLANTED", ["99999"])] * 2
    with pytest.raises(ValueError, match="no spec for MEMO"):
        intake.run_folder_reports_by_type(*common_args, ["MEMO"])


def test_workbook_with_invalid_row_or_cell_references_is_unreadable(spark):
    bodies = [
        '<row r="2"/><row r="2"/>',
        f'<row r="{10**30}"/>',
        '<row><c r="ZZZZZZ1"><v>1</v></c></row>',
        "<row/>",
    ]
    sheet_template = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">%s</worksheet>'
    files = [
        {"content": workbook([], {"xl/worksheets/sheet2.xml": sheet_template % body})}
        for body in bodies
    ]
    validated_df = validate_files(
        decode_workbooks(table(spark, "workbook_files", files))
    )
    assert [
        status
        for _, status in collect_sorted_tuples(validated_df.select("file_id", "status"))
    ] == ["unreadable"] * 3 + ["no_case_id"]
