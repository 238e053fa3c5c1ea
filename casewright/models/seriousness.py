"""Predict whether a case is serious, to triage new cases and those with a missing or ambiguous seriousness flag."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, isnotnull, lower, trim, when

from casewright.columns import CASE_ID, PRODUCT_KEY, ROW_SEQ, SERIOUS
from casewright.models import logistic
from casewright.operators.cases import get_first_rows
from casewright.scratch import materialize

# Excludes the seriousness flag and the six criteria, which may not be available yet for a new case.
FEATURES = ("product", "age_decade", "sex", "country", "reaction", "outcome")
NUM_HASH_FEATURES = 2**16
REGULARIZATION_STRENGTH = 5.0


def build_case_features(events: DataFrame) -> DataFrame:
    """Return one row per case with its features and ``label``, which is null if the flag is missing or ambiguous."""
    label = when(lower(SERIOUS).isin("serious", "not serious"), col("is_serious"))
    decade = when(isnotnull("age_group"), floor(col("age") / 10).cast("string"))
    normalized_cols = [
        lower(trim(name)).alias(name)
        for name in ("sex", "country", "reaction", "outcome")
    ]
    event_features = events.select(
        ROW_SEQ,
        "product",
        CASE_ID,
        "loaded_at",
        label.alias("label"),
        decade.alias("age_decade"),
        *normalized_cols
    )
    return get_first_rows(event_features, PRODUCT_KEY)


def score_cases(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """Return the ``probability`` that each case from ``build_case_features`` is serious."""
    return logistic.score(model, cases).select(
        ROW_SEQ, "product", CASE_ID, "label", "probability"
    )


def triage_cases(
    events: DataFrame, train_before: Column, model_folder: str
) -> DataFrame:
    """Train on labelled cases loaded before ``train_before``, save the model, and score all other cases."""
    cases = materialize(build_case_features(events))
    is_training = isnotnull("label") & (col("loaded_at") < train_before)
    model = logistic.fit(
        cases.filter(is_training),
        "label",
        FEATURES,
        NUM_HASH_FEATURES,
        REGULARIZATION_STRENGTH,
    )
    logistic.save(events.sparkSession, model, model_folder)
    return score_cases(model, cases.filter(~is_training))
