"""Shared streaming infrastructure: checkpointing, exactly-once writes, and replay of stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from casewright.filesystem import HadoopDirectory
from casewright.operators.ranking import build_range_predicates
from casewright.operators.sizing import estimate_task_count
from casewright.scratch import ScratchFolder, scratch_scope
from casewright.session import STATE_SETTINGS, derive_session
from casewright.sinks.tables import AppendOnlyTable


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables in one folder.

    A new instance on the same folder resumes the job. On restart, Spark retries the unfinished batch with the same
    id, and the tables skip batches that they have already committed. Together this gives exactly-once writes.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the single stream whose micro-batches are passed to ``store``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: str) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored result as of the latest batch."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.store(batch_df, f"batch-{batch_id}")

    def _tables(self) -> list[AppendOnlyTable]:
        return [
            value for value in vars(self).values() if isinstance(value, AppendOnlyTable)
        ]

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query. ``trigger`` is passed to ``DataStreamWriter.trigger`` and defaults to ``availableNow``."""
        folder = HadoopDirectory(self.spark, self.folder)
        if any(table.exists() for table in self._tables()) and not folder.contains(
            "checkpoint/offsets"
        ):
            raise ValueError(
                f"{self.folder} has lost its checkpoint; new batches would be taken for replays"
            )
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def append_stateful_batch(
    table: AppendOnlyTable, batch_df: DataFrame, batch: str
) -> None:
    """Append the output of a stateful operator, evaluating it exactly once.

    An already committed batch has nothing to write, but must still be executed to update Spark's state store.
    """
    if table.holds(batch):
        batch_df.write.format("noop").mode("append").save()
    else:
        table.add(batch_df, batch)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the integer column ``key``, within and across micro-batches.

    Spark's streaming deduplication shuffles all duplicates of a key to one task, so a map-side pass runs first to
    limit skew.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        [key]
    )


class ReplaySource(NamedTuple):
    """A stored table to replay and the name of its arrival timestamp column."""

    table: DataFrame
    arrival: str


def replay(job: StreamJob, *sources: ReplaySource, num_chunks: int = 3) -> DataFrame:
    """Replay stored tables as streams through a new job and return its result.

    Rows are written to staging directories in chunks, ordered by arrival time. The job stops after each chunk and
    resumes from its checkpoint for the next, as a scheduled job would.
    """
    if HadoopDirectory(job.spark, job.folder).contains("checkpoint"):
        raise ValueError(
            f"{job.folder} already holds a job; replaying into it would count rows twice"
        )
    # A streaming query's shuffle partition count is fixed when it first starts.
    num_partitions = max(estimate_task_count(source.table) for source in sources)
    spark = derive_session(
        job.spark,
        {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
    )
    staging_dirs = [ScratchFolder(spark) for _ in sources]
    streams = [
        spark.readStream.schema(table.schema).parquet(d.path)
        for (table, _), d in zip(sources, staging_dirs)
    ]
    source_predicates = [
        build_range_predicates(table, unix_micros(arrival), num_chunks)
        for table, arrival in sources
    ]
    for chunk_predicates in zip_longest(*source_predicates):
        for source, staging_dir, predicate in zip(
            sources, staging_dirs, chunk_predicates
        ):
            if predicate is not None:
                staging_dir.store(source.table.filter(predicate))
        job.catch_up(*streams)
    for staging_dir in staging_dirs:
        staging_dir.discard()
    return job.result()
