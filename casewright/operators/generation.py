"""Batch generation of section drafts, offline or with a caller-supplied text generator."""

import copy
import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    format_string,
    isnotnull,
    lit,
    sha2,
    to_json,
    when,
)

from casewright.functions.grounding import build_section_text
from casewright.functions.narration import narrate
from casewright.operators.joins import skew_join
from casewright.operators.sizing import estimate_task_count
from casewright.scratch import Workspace, materialize, scoped_folder

# A generator maps (system message, user message) to text. It runs on the executors, so it must be picklable.
# An optional ``check_setup`` method runs on an executor first, and should raise if no call could succeed.
Generator = Callable[[str, str], str]

# A section's user message: its instructions followed by its evidence packet.
USER_MESSAGE_TEMPLATE = "Instructions: %s\n\nEvidence payload:\n%s"

NO_REPLY_ERROR = "no reply"

# Maximum concurrent calls per task, and the approximate number of calls per thread in each chunk of prompts.
THREADS_PER_TASK = 8
CALLS_PER_THREAD = 500

REPLY_SCHEMA = pa.schema(dict.fromkeys(["_prompt", "reply", "error"], pa.string()))


class GeneratorNotReady(RuntimeError):
    """Raised when a generator is misconfigured and every call to it would fail."""


def with_prompts(sections: DataFrame) -> DataFrame:
    """Add ``system_message`` and ``user_message``. Prompts contain only aggregates, never case-level data."""
    user_message = when(
        isnotnull("instructions"),
        format_string(USER_MESSAGE_TEMPLATE, "instructions", "evidence_packet"),
    )
    return sections.withColumns(
        {"system_message": col("system_prompt"), "user_message": user_message}
    )


def prompt_id() -> Column:
    """Return the SHA-256 hash of the system and user messages, used to deduplicate prompts."""
    return sha2(to_json(array("system_message", "user_message")), 256)


def _sanitize_utf8(text: str) -> str:
    return text.encode("utf-8", "replace").decode("utf-8")


def _safe_generate(
    generator: Generator, system_message: str, user_message: str
) -> dict[str, str]:
    try:
        reply = generator(system_message, user_message)
        return (
            {"error": NO_REPLY_ERROR}
            if reply is None
            else {"reply": _sanitize_utf8(reply)}
        )
    except Exception as error:
        return {"error": _sanitize_utf8(str(error) or type(error).__name__)}


def check_generator_ready(spark: SparkSession, generator: Generator) -> None:
    """Raise ``GeneratorNotReady`` if the generator is not callable or its setup check fails on an executor."""
    if not callable(generator):
        raise GeneratorNotReady(
            f"A generator must be a function of two messages, not {type(generator).__name__}"
        )
    if not hasattr(generator, "check_setup"):
        return

    def run_setup_check(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            generator.check_setup()
        except Exception as error:
            yield pa.record_batch({"complaint": [_sanitize_utf8(str(error))]})

    if (
        failure := spark.range(1, numPartitions=1)
        .mapInArrow(run_setup_check, "complaint string")
        .first()
    ):
        raise GeneratorNotReady(f"The generator is not set up: {failure.complaint}")


def _answer(
    batches: Iterator[pa.RecordBatch], generator: Generator, threads: int
) -> Iterator[pa.RecordBatch]:
    """Generate replies by splitting each batch across threads, each with its own copy of the generator."""

    def generate_replies(
        thread_generator: Generator, rows: list[dict]
    ) -> pa.RecordBatch:
        replies = [
            row
            | _safe_generate(
                thread_generator, row["system_message"], row["user_message"]
            )
            for row in rows
        ]
        return pa.RecordBatch.from_pylist(replies, REPLY_SCHEMA)

    generators = [copy.copy(generator) for _ in range(threads)]
    with ThreadPoolExecutor(threads) as pool:
        for rows in map(pa.RecordBatch.to_pylist, batches):
            yield from pool.map(
                generate_replies,
                generators,
                [rows[offset::threads] for offset in range(threads)],
            )


def call_generator(
    prompts: DataFrame,
    generator: Generator,
    max_concurrent_calls: int | None = None,
    calls_per_thread: int = CALLS_PER_THREAD,
) -> DataFrame:
    """Add ``generated_text`` and ``generation_error`` by calling the generator once for each distinct prompt.

    Calls run eagerly in chunks, and each chunk's replies are persisted. Downstream actions therefore never repeat
    a call or see different text, and a task retry repeats only its partition of one chunk. Without
    ``max_concurrent_calls``, each core makes one call at a time. A failed call affects only the rows with its prompt.
    """
    if max_concurrent_calls is not None and max_concurrent_calls < 1:
        raise ValueError("max_concurrent_calls must be at least 1")
    check_generator_ready(prompts.sparkSession, generator)
    prompts = materialize(prompts.withColumn("_prompt", prompt_id()))
    num_tasks = (
        math.ceil(max_concurrent_calls / THREADS_PER_TASK)
        if max_concurrent_calls
        else estimate_task_count(prompts)
    )
    threads = (max_concurrent_calls or num_tasks) // num_tasks
    process_partition = partial(_answer, generator=generator, threads=threads)
    output_columns = build_section_text("reply", "error").alias("generated_text"), expr(
        "error AS generation_error"
    )

    reply_folder = scoped_folder(prompts.sparkSession)
    with Workspace() as workspace:
        valid_prompts = prompts.select(
            "_prompt", "system_message", "user_message"
        ).filter("user_message IS NOT NULL")
        # Each chunk is a range of prompt hashes, so sorting by hash lets it skip the rest of each file.
        distinct_prompts = workspace.store(
            valid_prompts.distinct().sortWithinPartitions("_prompt")
        )
        num_chunks = max(
            1,
            math.ceil(
                distinct_prompts.count() / (num_tasks * threads * calls_per_thread)
            ),
        )
        boundaries = [
            f"{(chunk << 64) // num_chunks:016x}" for chunk in range(num_chunks)
        ]
        for low, high in zip(boundaries, [*boundaries[1:], "g"]):
            chunk = distinct_prompts.filter(
                (col("_prompt") >= low) & (col("_prompt") < high)
            ).repartition(num_tasks, "_prompt")
            chunk_replies = chunk.mapInArrow(
                process_partition, "_prompt string, reply string, error string"
            )
            replies = reply_folder.store(
                chunk_replies.select("_prompt", *output_columns)
            )
    return skew_join(prompts, replies, ["_prompt"], "left").drop("_prompt")


def generate(
    prompts: DataFrame,
    generator: Generator | None = None,
    max_concurrent_calls: int | None = None,
) -> DataFrame:
    """Add ``generated_text`` and ``generation_error``, using the offline narrator if no generator is given."""
    if generator is not None:
        return call_generator(prompts, generator, max_concurrent_calls)
    null_error = lit(None).cast("string")
    return prompts.withColumns(
        {"generated_text": narrate("evidence_packet"), "generation_error": null_error}
    )
