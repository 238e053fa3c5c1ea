"""Writers for outputs consumed directly by users and downstream systems: named files and JSON Lines."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casewright.filesystem import HadoopDirectory, resolve_arrow_file_system


def write_files_lazily(files: DataFrame, folder: str) -> DataFrame:
    """Return the rows without ``content``. Evaluating them writes each row's raw ``content`` to the file ``name``.

    Spark's writers cannot set file names and would create one directory per row. Each file is written to a temporary
    path and renamed once complete, and task retries are idempotent, so the write tolerates executor loss.
    """
    target_dir = HadoopDirectory(files.sparkSession, folder)
    uri = target_dir.uri
    # Fail fast on the driver, rather than in every task, if Python cannot access the directory.
    resolve_arrow_file_system(uri)
    target_dir.create()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_file_system(uri)
        temp_path = f"{root}/.attempt-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for file_name, data in zip(batch["name"].to_pylist(), batch["content"]):
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(data.as_buffer())
                fs.move(temp_path, f"{root}/{file_name}")
            yield batch.drop_columns(["content"])

    return files.withColumn("content", col("content").cast("binary")).mapInArrow(
        write, files.drop("content").schema
    )


def write_json(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as JSON Lines, including null fields, and read it back with the same schema."""
    df.write.json(folder, ignoreNullFields=False)
    return df.sparkSession.read.json(folder, schema=df.schema, mode="FAILFAST")


def write_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back with the same schema."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
