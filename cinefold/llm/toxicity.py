"""Toxicity scoring with gradient-boosted trees and isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, pmod, struct, xxhash64

from cinefold.llm.tasks import workspace
from cinefold.llm.toxicity_features import FEATURES, Lexicon, toxicity_features

THRESHOLD = 0.7
MAX_EXAMPLES = 100_000
MAX_LEXICON_WORDS = 20_000

_NUM_TREES = 20
_MAX_DEPTH = 3
_LEARNING_RATE = 0.3

# One in this many examples is held out from tree training and used for calibration.
_CALIBRATION_SHARE = 4

# Weight of the raw score in the final score, to break ties where the calibration curve is flat.
_VOTE_SHARE = 0.001

# Boosting runs a short job for every level of every tree, so its tasks should not be tiny.
_EXAMPLES_PER_TASK = 25_000


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, a GBT classifier over ``FEATURES``, and a probability calibrator."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_lexicon_words: int = MAX_LEXICON_WORDS,
    ) -> ToxicityModel:
        """Train on ``docs`` joined to ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

        At most ``max_examples`` labels are sampled by a hash of their id, so they can be broadcast
        to avoid shuffling the corpus. Labels with a null id or value are ignored. An id or text
        with multiple labels is deduplicated and counts as toxic if any label is toxic. An empty
        text is always added as a clean example, so with no labels every score is 0.
        """
        sampled_labels = (
            labels.where(isnotnull("doc_id") & isnotnull("toxic"))
            .groupBy("doc_id")
            .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("label"))
            .orderBy(xxhash64("doc_id"))
            .limit(max_examples)
        )
        spark = docs.sparkSession
        with workspace(spark) as scratch:
            labelled = docs.select("doc_id", "text").join(
                broadcast(sampled_labels), "doc_id"
            )
            examples = scratch.keep(
                labelled.groupBy("text").agg(F.max("label").alias("label"))
            )
            lexicon = Lexicon.learn(examples, max_lexicon_words)
            features_df = scratch.keep(
                examples.select(
                    xxhash64("text").alias("digest"),
                    toxicity_features("text", lexicon, col("label")).alias("features"),
                    "label",
                )
            )
            num_partitions = 1 + features_df.count() // _EXAMPLES_PER_TASK
            features_df = scratch.keep(
                features_df.repartition(num_partitions).sortWithinPartitions("digest")
            )
            is_holdout = pmod("digest", lit(_CALIBRATION_SHARE)) == 0
            trees = _fit_trees(features_df.where(~is_holdout), num_partitions)
            return cls(
                lexicon,
                trees,
                _fit_calibrator(_with_raw_score(features_df.where(is_holdout), trees)),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model that ``save`` wrote to ``path``."""
        return cls(
            Lexicon.load(spark, f"{path}/lexicon"),
            GBTClassificationModel.load(f"{path}/trees"),
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the new directory ``path``, to score later crawls consistently."""
        self.lexicon.save(spark, f"{path}/lexicon")
        self.trees.save(f"{path}/trees")
        self.calibration.save(f"{path}/calibration")

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxicity``, the probability that a text is toxic, in one pass with no shuffle.

        The score depends only on the full text, so null ids, duplicate rows and empty inputs need
        no special handling. A null text is scored as an empty one. Other columns pass through,
        except an existing ``toxicity`` column, which is replaced.
        """
        features_df = docs.drop("toxicity").select(
            struct("*").alias("row"),
            toxicity_features("text", self.lexicon).alias("features"),
        )
        scored = self.calibration.transform(_with_raw_score(features_df, self.trees))
        blended_score = (1 - _VOTE_SHARE) * col("toxicity") + _VOTE_SHARE * col("vote")
        return scored.select("row.*", blended_score.alias("toxicity"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their original columns."""
    scored = model.score(docs.select(struct("*").alias("whole"), "text"))
    return scored.where(col("toxicity") < threshold).select("whole.*")


def _fit_trees(examples: DataFrame, num_partitions: int) -> GBTClassificationModel:
    empty_text = examples.sparkSession.range(1).select(
        lit([0.0] * len(FEATURES)), lit(0)
    )
    train_df = (
        examples.select("features", "label").union(empty_text).coalesce(num_partitions)
    )
    classifier = GBTClassifier(
        maxIter=_NUM_TREES,
        maxDepth=_MAX_DEPTH,
        stepSize=_LEARNING_RATE,
        maxBins=128,
        minInstancesPerNode=3,
    )
    return classifier.setSeed(0).fit(
        train_df.withColumn("features", array_to_vector("features"))
    )


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    """Add ``vote``, the classifier's uncalibrated score between 0 and 1."""
    predictions = trees.transform(
        features_df.withColumn("features", array_to_vector("features"))
    )
    return predictions.withColumn("vote", vector_to_array("probability")[1])


def _fit_calibrator(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of label on raw score, adding the endpoints (0, 0) and (1, 1)."""
    endpoints = scored.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").alias("vote"), "id"
    )
    regression = IsotonicRegression(featuresCol="vote", predictionCol="toxicity")
    return regression.fit(scored.select("vote", "label").union(endpoints))
