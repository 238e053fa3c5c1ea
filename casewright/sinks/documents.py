"""Write a run's Markdown documents and their lookup index.

Within a run directory, ``reports/`` contains the documents, and ``index/`` maps each current report's key to its
document ``path``, relative to the output directory. ``withdrawn/`` lists reports from the previous run that are no
longer current; their files are not moved or deleted.

The session setting ``spark.casewright.documentLayout`` controls how documents are stored:

* ``files`` (default): as ``reports/17,PERIODIC.md``. The directory must be accessible from Python workers.
* ``folders``: as the only file in ``reports/document=17,PERIODIC.md``. This works wherever Spark can write.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    translate,
    url_encode,
    when,
)

from casewright.filesystem import HadoopDirectory, UnsupportedFileSystemError
from casewright.operators.joins import null_safe_join
from casewright.sinks.files import write_json, write_files_lazily
from casewright.sinks.versions import VersionedFolder

LAYOUT_SETTING = "spark.casewright.documentLayout"

# File systems limit names to 255 bytes. Longer keys are replaced by their hash and can be looked up in the index.
MAX_FILE_STEM_LENGTH = 200


def _file_name(key: Sequence[str], escape_char: str) -> Column:
    encoded_key = concat_ws(
        ",", *[url_encode(col(name).cast("string")) for name in key]
    )
    stem = when(
        length(encoded_key) <= MAX_FILE_STEM_LENGTH,
        translate(encoded_key, "%", escape_char),
    )
    return concat(coalesce(stem, sha2(encoded_key, 256)), lit(".md"))


def _write_as_files(
    reports: DataFrame, folder: str, key: Sequence[str], name_by: Sequence[str]
) -> DataFrame:
    files = reports.select(
        *key, _file_name(name_by, "%").alias("name"), col("markdown").alias("content")
    )
    try:
        return write_files_lazily(files, folder)
    except UnsupportedFileSystemError as error:
        raise UnsupportedFileSystemError(
            f"{error}. Set {LAYOUT_SETTING} to 'folders' to write through Spark."
        ) from error


def _write_as_folders(
    reports: DataFrame, folder: str, key: Sequence[str], name_by: Sequence[str]
) -> DataFrame:
    # Spark would re-escape '%' and '*' in partition directory names. Its text writer restores the trailing newline.
    name = replace(_file_name(name_by, "~"), lit("*"), lit("!"))
    body = regexp_replace("markdown", r"\n\z", "")
    reports.select(name.alias("document"), body).write.partitionBy("document").text(
        folder
    )
    return reports.select(*key, concat(lit("document="), name).alias("name"))


LAYOUT_WRITERS = {"files": _write_as_files, "folders": _write_as_folders}


def write_markdown(
    reports: DataFrame,
    run_folder: str,
    key: Sequence[str],
    name_by: Sequence[str] | None = None,
    changed: Column | None = None,
) -> None:
    """Write each report's ``markdown`` as UTF-8, named by its URL-encoded ``name_by`` columns (default: ``key``).

    If the ``changed`` condition is given, only matching reports are written, and the index points to the existing
    files of unchanged reports.
    """
    spark = reports.sparkSession
    layout = spark.conf.get(LAYOUT_SETTING, "files")
    if layout not in LAYOUT_WRITERS:
        raise ValueError(
            f"{LAYOUT_SETTING} must be 'files' or 'folders', not {layout!r}"
        )
    output_dir, _, version = run_folder.rpartition("/")
    path = concat(lit(f"{version}/reports/"), "name").alias("path")

    def write_documents(df: DataFrame) -> DataFrame:
        return LAYOUT_WRITERS[layout](
            df, f"{run_folder}/reports", key, name_by or key
        ).select(*key, path)

    previous_version = VersionedFolder(spark, output_dir).latest
    if not previous_version or not HadoopDirectory(
        spark, previous_version.path
    ).contains("index"):
        write_json(write_documents(reports), f"{run_folder}/index")
        return
    schema = reports.select(*key, lit("").alias("path")).schema
    previous_index = spark.read.json(f"{previous_version.path}/index", schema=schema)
    if changed is None:
        entries = write_documents(reports)
    else:
        unchanged_entries = null_safe_join(
            previous_index, reports.filter(~changed).select(*key), key, "left_semi"
        )
        entries = write_documents(reports.filter(changed)).unionByName(
            unchanged_entries
        )
    index = write_json(entries, f"{run_folder}/index")
    write_json(
        null_safe_join(previous_index, index.select(*key), key, "left_anti"),
        f"{run_folder}/withdrawn",
    )
