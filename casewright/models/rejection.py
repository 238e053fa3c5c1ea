"""Predict which drafts will be rejected in human review, to prioritize the review queue."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from casewright.models import logistic
from casewright.operators.judging import NUMBER_FAULTS, find_number_faults
from casewright.operators.review import get_latest_decisions
from casewright.operators.sizing import repartition_if_small
from casewright.scratch import materialize

FEATURES = ("model_name", "section_id", *NUMBER_FAULTS)
NUM_HASH_FEATURES = 2**12
REGULARIZATION_STRENGTH = 2.0


def build_draft_features(drafts: DataFrame) -> DataFrame:
    """Return the drafts with a 0/1 indicator column for each check in ``NUMBER_FAULTS``."""
    checked_drafts = find_number_faults(repartition_if_small(drafts, "draft_id"))
    return checked_drafts.withColumns(
        {fault: col(fault).cast("double") for fault in NUMBER_FAULTS}
    )


def score_drafts(model: PipelineModel, drafts: DataFrame) -> DataFrame:
    """Return the ``probability`` that each draft will be rejected."""
    return logistic.score(model, build_draft_features(drafts)).select(
        "draft_id", "probability"
    )


def rank_review_queue(
    drafts: DataFrame, decisions: DataFrame, train_before: Column, model_folder: str
) -> DataFrame:
    """Train on reviewed drafts generated before ``train_before``, save the model, and score all later drafts."""
    labelled = drafts.join(
        get_latest_decisions(decisions).select("draft_id", "rejected"),
        "draft_id",
        "left",
    )
    is_before_cutoff = col("generated_at") < train_before
    examples = materialize(
        build_draft_features(
            materialize(labelled.filter(~is_before_cutoff | isnotnull("rejected")))
        )
    )
    model = logistic.fit(
        examples.filter(is_before_cutoff),
        "rejected",
        FEATURES,
        NUM_HASH_FEATURES,
        REGULARIZATION_STRENGTH,
    )
    logistic.save(drafts.sparkSession, model, model_folder)
    return logistic.score(model, examples.filter(~is_before_cutoff)).select(
        "draft_id", "rejected", "probability"
    )
