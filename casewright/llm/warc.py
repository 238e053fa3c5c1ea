"""Write web pages to WARC archives, and read archives of any size in parallel by byte range.

A task that starts mid-file cannot tell whether the magic bytes it finds start a record or are part of a payload,
which may itself be an archive. Each task therefore only reports candidate records, each with its successor's
offset. Pointer jumping then selects the candidates that are reachable from the start of the file: first within
each range, then across ranges, using a number of joins logarithmic in the number of ranges per file.

Tasks open the files directly, so these must be on a file system supported by ``resolve_arrow_file_system``.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    format_string,
    isnull,
    lit,
    raise_error,
    sequence,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from casewright.filesystem import HadoopDirectory, resolve_arrow_file_system
from casewright.llm.batches import SLICE_BYTES, slice_by_size
from casewright.llm.corpus import text_or_empty
from casewright.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    CorruptRecordError,
    escape_uri,
    format_record,
    read_record,
    find_next_offset,
)
from casewright.operators.joins import null_safe_join, skew_join
from casewright.operators.sizing import broadcast_if_small, repartition_if_small
from casewright.scratch import Workspace, materialize

MIN_REVISIT_BYTES = 100
RANGE_BYTES = 32 * 1024 * 1024
BUFFER_BYTES = 256 * 1024
GZIP_LEVEL = 3
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# The profile URI that the WARC standard defines for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["original"] is not None
    payload = page["payload"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": escape_uri(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["original"], page["digest"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(
        headers, http_header.encode() + (b"" if is_revisit else payload)
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    """Write one archive per task to a temporary file and rename it when complete. Retries write identical bytes."""
    if (first_batch := next(batches, None)) is None:
        return
    task_context = TaskContext.get()
    fs, root = resolve_arrow_file_system(folder)
    file_name = f"pages-{task_context.partitionId():06d}.warc" + (
        ".gz" if compress else ""
    )
    temp_path = f"{root}/.attempt-{task_context.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as file:
        for batch in chain([first_batch], batches):
            for row_slice in slice_by_size(pc.binary_length(batch["payload"])):
                for page in batch[row_slice].to_pylist():
                    record = _format_page_record(page, date)
                    file.write(
                        gzip.compress(record, GZIP_LEVEL, mtime=0)
                        if compress
                        else record
                    )
        length = file.tell()
    fs.move(temp_path, f"{root}/{file_name}")
    yield pa.record_batch({"path": [f"{folder}/{file_name}"], "length": [length]})


def _find_revisits(pages: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(page_id, digest, original)`` for each page that duplicates the payload of a page with a smaller id.

    Only digests are grouped, so heavily duplicated payloads are never shuffled to a single task.
    """
    page_digests = workspace.store(pages.select("page_id", "digest"))
    digest_counts = page_digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    originals = workspace.store(
        digest_counts.where("copies > 1 AND original IS NOT NULL").drop("copies")
    )
    return workspace.store(
        skew_join(page_digests, originals, ["digest"])
        .where("NOT original <=> page_id")
        .distinct()
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    date: str = UNKNOWN_DATE,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new folder and return ``(path, length)`` per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response record and the others as revisit records. Null html becomes an empty payload, a null URL becomes
    ``about:blank``, and null ids rank last. Duplicate rows produce identical records. Other columns are ignored,
    and empty input produces no files.
    """
    output_dir = HadoopDirectory(pages.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty.")
    output_dir.create()
    payloads = pages.select(
        "page_id",
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    payloads = repartition_if_small(payloads, "page_id").withColumn(
        "digest", sha2("payload", 256)
    )
    write_partition = partial(
        _write_file, folder=output_dir.uri, date=date, compress=compress
    )
    with Workspace() as workspace:
        revisits = _find_revisits(
            payloads.where(F.length("payload") >= min_revisit_bytes), workspace
        )
        with_originals = null_safe_join(
            payloads, broadcast_if_small(revisits), ["page_id", "digest"], "left"
        )
        sorted_pages = with_originals.sortWithinPartitions("page_id", "digest", "url")
        return materialize(
            sorted_pages.mapInArrow(write_partition, "path string, length long")
        )


def _open_archive(path: str) -> tuple[io.BufferedReader, bool]:
    """Open an archive and return the file and whether its records are gzip members."""
    fs, fs_path = resolve_arrow_file_system(path)
    file = io.BufferedReader(fs.open_input_file(fs_path), BUFFER_BYTES)
    return file, file.read(len(GZIP_MAGIC)) == GZIP_MAGIC


def _find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Use pointer jumping to find the first offset in each candidate's chain that is not among ``offsets``."""
    next_index = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    last_index = np.where(
        offsets[next_index] == successors, next_index, np.arange(len(offsets))
    )
    while ((jumped_index := last_index[last_index]) != last_index).any():
        last_index = jumped_index
    return successors[last_index]


def _find_candidates(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    for path, file_size, start in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        file, compressed = _open_archive(path)
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        candidates = []
        with file:
            file.seek(start)
            for match in re.finditer(
                re.escape(magic),
                file.read(min(range_bytes + len(magic) - 1, file_size - start)),
            ):
                offset = start + match.start()
                try:
                    candidates.append(
                        (offset, find_next_offset(file, offset, file_size, compressed))
                    )
                except CorruptRecordError:
                    continue
        if candidates:
            offsets, successors = np.array(candidates).T
            columns = [
                pa.repeat(path, len(candidates)),
                offsets,
                successors,
                _find_chain_exits(offsets, successors),
            ]
            yield pa.record_batch(columns, ["path", "offset", "successor", "exit"])


def _read_record_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, file_size, offset, end in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        file, compressed = _open_archive(path)
        with file:
            while offset < end:
                try:
                    record = read_record(file, offset, file_size, compressed)
                    successor, fields = record.successor, {
                        "headers": record.headers,
                        "payload": record.payload,
                    }
                except CorruptRecordError as error:
                    successor, fields = _skip_corrupt_record(
                        file, offset, file_size, compressed
                    ), {"error": str(error)}
                rows.append(
                    {
                        "path": path,
                        "offset": offset,
                        "length": successor - offset,
                        **fields,
                    }
                )
                buffered_bytes += len(fields.get("payload", b"")) + successor - offset
                offset = successor
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


def _skip_corrupt_record(
    file: io.BufferedReader, offset: int, file_size: int, compressed: bool
) -> int:
    """Skip an intact gzip member with invalid content. Other corruption leaves no reliable boundary, so skip to EOF."""
    try:
        return find_next_offset(file, offset, file_size, compressed)
    except CorruptRecordError:
        return file_size


def _resolve_range_starts(
    starts: DataFrame, candidates: DataFrame, max_ranges: int, workspace: Workspace
) -> DataFrame:
    """Follow the record chain from each file's start and return the offsets where it enters a range, breaks or ends."""
    join_keys = ["path", "offset"]
    entry_points = starts.unionByName(candidates.selectExpr("path", "exit AS offset"))
    jumps = workspace.store(
        candidates.join(entry_points.distinct(), join_keys, "left_semi").select(
            *join_keys, "exit"
        )
    )
    reachable, stride = starts, 1
    while True:
        jump_targets = reachable.join(jumps, join_keys).selectExpr(
            "path", "exit AS offset"
        )
        reachable = workspace.store(reachable.unionByName(jump_targets))
        stride *= 2
        if stride > max_ranges:
            return reachable
        next_jumps = jumps.selectExpr("path", "offset AS exit", "exit AS beyond")
        doubled_jumps = jumps.join(next_jumps, ["path", "exit"]).selectExpr(
            *join_keys, "beyond AS exit"
        )
        jumps = workspace.store(doubled_jumps, replacing=jumps)


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the files listed as ``(path, length)`` into rows of ``RECORDS_SCHEMA``. Header names are lowercased.

    Each file is either uncompressed or has one gzip member per record. Unreadable bytes produce a row with an
    ``error``; if the next record boundary is unknown, that row covers the rest of the file. Files listed more than
    once are read once, and empty files produce no records.
    """
    ranges_in_file = ceil(col("length") / range_bytes)
    with Workspace() as workspace:
        files = workspace.store(
            files.where("path IS NOT NULL AND length > 0")
            .select("path", "length")
            .distinct()
        )
        max_ranges, total_bytes = files.agg(
            F.max(ranges_in_file), F.sum("length")
        ).first()
        num_partitions = max(
            files.sparkSession.sparkContext.defaultParallelism,
            (total_bytes or 0) // RANGE_BYTES,
        )
        starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes))).alias(
            "start"
        )
        ranges = files.select("path", "length", starts).repartition(
            num_partitions, "path", "start"
        )
        scan_ranges = partial(_find_candidates, range_bytes=range_bytes)
        candidates = workspace.store(
            ranges.mapInArrow(
                scan_ranges, "path string, offset long, successor long, exit long"
            )
        )

        reachable = _resolve_range_starts(
            files.selectExpr("path", "0L AS offset"),
            candidates,
            max_ranges or 0,
            workspace,
        )
        verified = (
            reachable.join(candidates, ["path", "offset"], "left")
            .join(files, "path")
            .where("offset < length")
        )
        splits = materialize(
            verified.selectExpr(
                "path", "length", "offset", "coalesce(exit, length) AS end"
            )
        )
    return splits.repartition(num_partitions, "path", "offset").mapInArrow(
        _read_record_ranges, from_arrow_schema(RECORDS_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return the page id, type, location, and full payload size and SHA-256 of each record from ``write_archives``.

    Size and digest are computed from the bytes actually read. A revisit inherits them from the response it
    ``refers_to``, or has nulls if that response is missing. A corrupt record raises an error.
    """
    headers = col("headers")
    corruption_error = raise_error(
        format_string("%s is damaged at byte %d: %s", "path", "offset", "error")
    )
    record_metadata = materialize(
        records.select(
            headers["page-id"].try_cast("long").alias("page_id"),
            when(isnull("error"), headers["warc-type"])
            .otherwise(corruption_error)
            .alias("record_type"),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response_id"
            ),
            F.length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "path",
            "offset",
        )
    )
    responses = record_metadata.where("record_type = 'response'")
    originals = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = record_metadata.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    referenced = originals.join(
        revisits.select("response_id").distinct(), "response_id", "left_semi"
    ).distinct()
    resolved = skew_join(
        revisits,
        materialize(referenced),
        ["response_id"],
        "left",
        spread_by=["path", "offset"],
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")
