import gzip
import hashlib
from pathlib import Path

import pytest

from casewright.llm.warc import build_page_index, read_archives, write_archives
from casewright.llm.warc_records import format_record
from tests.llm.support import sort_rows, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_resource_record(name: str, block: bytes) -> bytes:
    return format_record({"WARC-Type": "resource", "Name": name}, block)


def stored_gzip(record: bytes) -> bytes:
    """Wrap a record in an uncompressed gzip member so that any magic bytes in it appear verbatim."""
    return gzip.compress(record, 0)


def make_file_listing_df(spark, *paths: Path):
    return spark.createDataFrame(
        [(f"file:{path}", path.stat().st_size) for path in paths],
        "path string, length long",
    )


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_as_response_and_revisit_records(
    unhelpful_spark, tmp_path, compress
):
    large_html = "é" * 50
    small_html = "x" * 99
    long_html = "<p>long</p>" * 300_000
    nested_records = (
        make_resource_record("inner", b"not a record of the file").decode() * 3
    )
    pages = [
        (7, "http://a.example/", large_html, 3),
        (3, "http://b.example/\r\nWARC-Type: revisit", large_html, None),
        (7, "http://a.example/", large_html, 3),
        (None, None, large_html, 3),
        (4, "", small_html, None),
        (5, "", small_html, None),
        (8, None, None, None),
        (9, None, "", None),
        (10, None, nested_records, None),
        (10, None, nested_records, None),
        (11, None, nested_records, 10),
        (12, None, long_html, None),
    ]
    pages_df = add_conflicting_columns(
        unhelpful_spark.createDataFrame([page[:3] for page in pages], PAGES_SCHEMA)
    )
    files_df = write_archives(pages_df, str(tmp_path / "a folder"), compress=compress)
    index_df = build_page_index(read_archives(files_df))
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in pages
        for payload in [(html or "").encode()]
    ]
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sort_rows(index_df.select(columns).collect()) == sort_rows(expected)

    decompress = gzip.decompress if compress else bytes
    content = b"".join(
        decompress(path.read_bytes()) for path in (tmp_path / "a folder").iterdir()
    )
    assert (
        content.startswith(b"WARC/1.1\r\n") and content.count(large_html.encode()) == 1
    )


@pytest.mark.parametrize("wrap", [bytes, stored_gzip])
def test_records_embedded_in_payloads_are_not_parsed_as_records(spark, tmp_path, wrap):
    embedded_records = b"".join(
        wrap(make_resource_record("decoy", b"x" * size)) for size in range(12)
    )
    blocks = [
        b"",
        embedded_records,
        b"WARC/1.1\r\n\x1f\x8b\x08",
        embedded_records[:-4],
        *(bytes([n]) * n for n in range(20)),
    ]
    archive = tmp_path / "nested.warc"
    archive.write_bytes(
        b"".join(
            wrap(make_resource_record(str(i), block)) for i, block in enumerate(blocks)
        )
    )
    records = (
        read_archives(make_file_listing_df(spark, archive, archive), range_bytes=150)
        .orderBy("offset")
        .collect()
    )
    assert [(record.headers["name"], record.payload) for record in records] == [
        (str(i), block) for i, block in enumerate(blocks)
    ]
    assert sum(record.length for record in records) == archive.stat().st_size


def test_reports_corrupt_records_and_accounts_for_all_bytes(spark, tmp_path):
    # Synthetic, deliberately corrupted archives.
    valid_record = make_resource_record("good", b"payload")
    contents = {
        "cut": valid_record + valid_record[:-9],
        "junk": b"this is no archive",
        "one_stream": gzip.compress(valid_record + valid_record)
        + gzip.compress(valid_record),
        "empty": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_archives(make_file_listing_df(spark, *tmp_path.iterdir()))
    rows = records_df.orderBy("path", "offset").collect()
    assert [(Path(row.path).name, row.error is None) for row in rows] == [
        ("cut", True),
        ("cut", False),
        ("junk", False),
        ("one_stream", False),
        ("one_stream", True),
    ]
    assert sum(row.length for row in rows) == sum(map(len, contents.values()))
    with pytest.raises(Exception, match="is damaged at byte"):
        build_page_index(records_df)


def test_empty_input_produces_no_files_or_records(spark, tmp_path):
    files_df = write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert files_df.isEmpty() and build_page_index(read_archives(files_df)).isEmpty()


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "earlier.warc").touch()
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
