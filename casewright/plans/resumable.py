"""A report run that can be resumed, retried and refreshed without repeating successful generator calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from casewright.functions.grounding import evaluate
from casewright.functions.markdown import render_plain_document
from casewright.operators.evidence import without_spec
from casewright.operators.generation import generate, prompt_id, check_generator_ready
from casewright.operators.joins import skew_join
from casewright.operators.ranking import build_range_predicates
from casewright.operators.sizing import repartition_if_small
from casewright.plans.flow import SECTION_FIELDS, ReportFlow
from casewright.plans.reporting import publish_run
from casewright.scratch import materialize, scratch_scope
from casewright.sinks.tables import AppendOnlyTable, UpsertTable
from casewright.sinks.versions import VersionedFolder

REQUEST_SECTION_KEY = ["request_id", "section_ord"]
PROMPT_FIELDS = ["prompt_id", "evidence_packet", "system_message", "user_message"]
TEXT_FIELDS = ["prompt_id", "generated_text", "generation_error", "evaluation"]

# Each output version is labelled with the latest attempt it includes.
ATTEMPT_LABEL = "attempt-"


class ResumableRun:
    """A run of a flow, checkpointed in ``folder`` across attempts. All attempts must use the same requests.

    The first attempt persists the prompts, so later attempts neither reread the rows nor see newer facts until
    ``refresh`` is called. Sections are drafted in batches of requests (``waves``), each committed atomically, so an
    interruption loses at most the batch in progress. An attempt or refresh with no pending work makes no generator
    calls and writes nothing.
    """

    def __init__(self, flow: ReportFlow, folder: str):
        if flow.generator_for:
            raise ValueError(
                "A resumable run shares texts between equal prompts, so it takes a single generator"
            )
        self._spark = flow.requests.sparkSession
        self.flow = flow
        self.output = f"{folder}/output"
        self._prompts = AppendOnlyTable(self._spark, f"{folder}/prompts")
        self._drafted = UpsertTable(
            self._spark, f"{folder}/sections", REQUEST_SECTION_KEY
        )

    def sections(self) -> DataFrame:
        """Return the current sections, each with the number of the ``attempt`` that drafted it."""
        return self._drafted.read()

    def attempt(
        self, waves: int = 8, stop_after: int | None = None, retry_failed: bool = False
    ) -> None:
        """Draft the pending sections in at most ``waves`` batches, then publish the complete reports.

        ``stop_after`` ends the attempt early after that many batches without publishing, e.g. to limit generator calls.
        With ``retry_failed``, sections whose call failed in an earlier attempt are also treated as pending.
        """
        if self._draft_pending(waves, stop_after, retry_failed):
            self.publish()

    @scratch_scope()
    def refresh(self, waves: int = 8) -> None:
        """Rebuild prompts from the current rows, redraft sections whose evidence changed, and rewrite their reports."""
        prompts = materialize(self._current_prompts())
        key_cols = [*self.flow.report_key, "section_ord", "prompt_id"]
        if (
            not self._prompts.exists()
            or not prompts.select(*key_cols)
            .subtract(self._prompts.read().select(*key_cols))
            .isEmpty()
        ):
            self._prompts.replace(prompts)
        self._draft_pending(waves)
        self.publish(only_redrafted=True)

    def _current_prompts(self) -> DataFrame:
        prompts = self.flow.prompts().withColumn("prompt_id", prompt_id())
        return prompts.select(
            *self.flow.report_key,
            "section_ord",
            "section_id",
            "section_title",
            *PROMPT_FIELDS,
        )

    def _attempts(self) -> int:
        return (
            self.sections().agg(F.max("attempt")).first()[0] or 0
            if self._drafted.exists()
            else 0
        )

    @scratch_scope()
    def _draft_pending(
        self, waves: int, stop_after: int | None = None, retry_failed: bool = False
    ) -> bool:
        """Draft the sections that have no text for their stored prompt, and return whether all batches ran."""
        if self.flow.generator is not None:
            check_generator_ready(self._spark, self.flow.generator)
        if not self._prompts.exists():
            self._prompts.replace(self._current_prompts())
        pending = self.flow.serve(self._prompts.read())
        if self._drafted.exists():
            completed = (
                self.sections().filter("generation_error IS NULL")
                if retry_failed
                else self.sections()
            )
            pending = materialize(
                pending.join(
                    completed, [*REQUEST_SECTION_KEY, "prompt_id"], "left_anti"
                )
            )
            if pending.isEmpty():
                return True
        attempt_number = self._attempts() + 1
        batch_predicates = build_range_predicates(pending, col("request_id"), waves)
        for predicate in batch_predicates[:stop_after]:
            self._drafted.add(
                self._draft(pending.filter(predicate)).withColumn(
                    "attempt", lit(attempt_number)
                )
            )
        return stop_after is None or stop_after >= len(batch_predicates)

    def _answer(self, prompts: DataFrame) -> DataFrame:
        flow = self.flow
        texts = generate(prompts, flow.generator, flow.max_concurrent_calls)
        evaluated = texts.withColumn(
            "evaluation", evaluate("generated_text", "evidence_packet", flow.strict)
        )
        return evaluated.select(*TEXT_FIELDS)

    def _draft(self, batch: DataFrame) -> DataFrame:
        """Draft a batch of sections, reusing cached text for prompts that succeeded and retrying those that failed."""
        prompt_ids = batch.select("prompt_id").distinct()
        stored_prompts = self._prompts.read().select(*PROMPT_FIELDS)
        prompts = repartition_if_small(stored_prompts.distinct(), "user_message").join(
            prompt_ids, "prompt_id", "left_semi"
        )
        if self._drafted.exists():
            cached_texts = (
                self.sections()
                .filter("generation_error IS NULL")
                .select(*TEXT_FIELDS)
                .dropDuplicates(["prompt_id"])
            )
            reused_texts = cached_texts.join(prompt_ids, "prompt_id", "left_semi")
            texts = reused_texts.unionByName(
                self._answer(prompts.join(cached_texts, "prompt_id", "left_anti"))
            )
        else:
            texts = self._answer(prompts)
        return skew_join(batch, materialize(texts), ["prompt_id"]).select(
            "request_id", "prompt_id", *SECTION_FIELDS
        )

    @scratch_scope()
    def publish(self, only_redrafted: bool = False) -> None:
        """Write documents and logs for reports with no missing sections, unless the latest attempt is already published.

        With ``only_redrafted``, a report with no redrafted sections reuses its file from the previous output.
        """
        flow = self.flow
        label = f"{ATTEMPT_LABEL}{self._attempts()}"
        latest_version = VersionedFolder(self._spark, self.output).latest
        if latest_version and latest_version.label == label:
            return
        changed = None
        if (
            only_redrafted
            and latest_version
            and latest_version.label.startswith(ATTEMPT_LABEL)
        ):
            changed = expr(
                f"(attempt > {int(latest_version.label.removeprefix(ATTEMPT_LABEL))}) <=> true"
            )

        specs = flow.specs.select(
            "report_id", "title", size("sections").alias("expected")
        )
        drafts_agg = collect_list(struct(*SECTION_FIELDS)).alias("drafts")
        drafts_by_request = (
            self.sections()
            .groupBy("request_id")
            .agg(drafts_agg, F.max("attempt").alias("attempt"))
        )
        reports = (
            skew_join(flow.requests, specs, ["report_id"])
            .join(drafts_by_request, "request_id", "left")
            .withColumn("sections", sort_array(coalesce("drafts", array())))
            .filter(size("sections") == col("expected"))
        )
        key_cols = ["request_id", *flow.report_key]
        reports = materialize(reports.select(*key_cols, "title", "sections", "attempt"))
        reports = reports.withColumn(
            "markdown", render_plain_document("title", "sections")
        )
        publish_run(
            reports,
            without_spec(flow.requests, flow.specs),
            self.output,
            key_cols,
            label=label,
            changed=changed,
        )
