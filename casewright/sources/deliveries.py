"""Load delivered files into a DataFrame of ``(file_id, product, file_name, content)``.

Spark's file scan skips empty files and names starting with ``_`` or ``.``. Deliveries must never be silently
dropped, so tasks list and read the files directly.
"""

import posixpath
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_replace,
    shiftrightunsigned,
    substring_index,
    xxhash64,
)

from casewright.filesystem import HadoopDirectory, resolve_arrow_file_system
from casewright.scratch import materialize
from casewright.sinks.files import write_files_lazily
from casewright.sources.sheets import FILE_COLUMNS

FILES_PER_TASK = 256
BYTES_PER_BATCH = 8 * 1024 * 1024
ENTRY_SCHEMA = pa.schema({"path": pa.string(), "is_folder": pa.bool_()})


def _expand_folders(
    batches: Iterator[pa.RecordBatch], uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry with its contents. Paths are relative to ``uri``."""
    fs, root = resolve_arrow_file_system(uri)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(ENTRY_SCHEMA)
        for folder in batch["path"].filter(batch["is_folder"]).to_pylist():
            entries = fs.get_file_info(
                FileSelector(posixpath.join(root, folder), recursive=recursive)
            )
            paths = [posixpath.relpath(entry.path, root) for entry in entries]
            yield pa.record_batch(
                [paths, [entry.type == FileType.Directory for entry in entries]],
                schema=ENTRY_SCHEMA,
            )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the relative ``path`` of every file in ``folder``. Subdirectories are listed in parallel."""
    expand = partial(_expand_folders, uri=HadoopDirectory(spark, folder).uri)
    schema = "path string, is_folder boolean"
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "true AS is_folder"
    )
    entries_df = root_df.mapInArrow(partial(expand, recursive=False), schema)
    repartitioned_df = entries_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return materialize(
        repartitioned_df.mapInArrow(partial(expand, recursive=True), schema).filter(
            "NOT is_folder"
        )
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_file_system(uri)

    def read_bytes(path: str) -> bytes:
        try:
            with fs.open_input_stream(
                posixpath.join(root, path), compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return b""

    for batch in batches:
        contents, buffered_bytes = [], 0
        for files_read, path in enumerate(batch["path"].to_pylist(), 1):
            contents.append(read_bytes(path) or None)
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= BYTES_PER_BATCH or files_read == len(batch):
                files = batch[files_read - len(contents) : files_read].select(
                    FILE_COLUMNS
                )
                yield files.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def read_folder(
    spark: SparkSession, folder: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Recursively read the files in ``folder``, including hidden ones. Empty files have null ``content``.

    ``manifest`` lists the files to read as ``(path, file_id, product, file_name)``, with paths relative to
    ``folder``; missing files also have null content. Without a manifest, every file is read: its ID is a hash of
    its relative path, and its product is the first directory in that path, or the file stem for top-level files.
    Only file metadata is shuffled, never the contents.
    """
    uri = HadoopDirectory(spark, folder).uri
    # Fail fast on the driver, rather than in every task, if Python cannot access the directory.
    resolve_arrow_file_system(uri)
    if manifest is None:
        manifest = list_files(spark, folder).select(
            "path",
            shiftrightunsigned(xxhash64("path"), 1).alias("file_id"),
            regexp_replace("path", r"(?s)/.*|\.[^./]*\z", "").alias("product"),
            substring_index("path", "/", -1).alias("file_name"),
        )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, manifest.count() // FILES_PER_TASK
    )
    schema = manifest.select(
        *FILE_COLUMNS, lit(None).cast("binary").alias("content")
    ).schema
    repartitioned_df = manifest.select("path", *FILE_COLUMNS).repartition(
        num_partitions, "path"
    )
    return repartitioned_df.mapInArrow(partial(_read_files, uri=uri), schema)


def unpack_archive(archive: DataFrame, folder: str, extension: str) -> DataFrame:
    """Extract a table of deliveries to files in ``folder`` and return a manifest for ``read_folder``.

    Files are named by ID because the original file names are not unique.
    """
    files = archive.select(
        concat_ws(".", "file_id", lit(extension)).alias("name"),
        *FILE_COLUMNS,
        "content"
    )
    return materialize(
        write_files_lazily(files, folder).withColumnRenamed("name", "path")
    )
