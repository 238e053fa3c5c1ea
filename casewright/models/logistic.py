"""Logistic regression on hashed features, persisted so that new data can be scored without retraining.

Feature hashing keeps the model size fixed regardless of the number of products or terms, and needs no special
handling for values unseen during training.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casewright.sinks.versions import get_current_output_path, replacing_output


def fit(
    examples: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    num_features: int,
    l2_penalty: float,
) -> PipelineModel:
    """Train on a boolean ``label_col``. String features are categorical, numeric ones continuous; nulls are ignored.

    ``l2_penalty`` is divided by the number of examples, so regularization weakens as the training set grows.
    """
    # Add one featureless example per class so that the fit is defined even for single-class or empty input.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("_target")
    )
    training = examples.select(
        *feature_cols, col(label_col).cast("double").alias("_target")
    )
    training = training.unionByName(prior, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="_features", numFeatures=num_features
    )
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="_target",
        probabilityCol="_probabilities",
        rawPredictionCol="",
        predictionCol="",
        regParam=l2_penalty / training.count(),
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(training)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add a ``probability`` column with the predicted probability that the label is true."""
    probability = vector_to_array("_probabilities")[1].alias("probability")
    return model.transform(examples).select(*examples.columns, probability)


def save(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save ``model`` as the current version in ``folder``."""
    with replacing_output(spark, folder) as version_path:
        model.save(f"{version_path}/model")


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    return PipelineModel.load(f"{get_current_output_path(spark, folder)}/model")
