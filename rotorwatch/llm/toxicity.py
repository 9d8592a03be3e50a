"""Score toxicity with gradient-boosted trees over dense features and isotonic calibration.

Features use fixed word lists and a lexicon learned from the labels. Training features use
out-of-fold lexicons to avoid target leakage, so the trees learn how reliable the lexicon is on
unseen texts. One fold is held out from tree training and used for calibration.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Self

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.llm.corpus import bounded_sample, stored, select_texts, sanitise_text
from rotorwatch.llm.toxicity_features import dense_features, term_evidence
from rotorwatch.sources.frames import create_small_df
from rotorwatch.sources.workspace import scratch_folder

FOLDS = 4
THRESHOLD = 0.5

_Z_SCORE = 1.96
_MIN_LIFT = 0.3
_LEXICON_SCHEMA = "term LONG, weight DOUBLE"


@dataclass(frozen=True)
class ToxicityModel:
    """The learned `lexicon` and the Spark ML `pipeline` that maps `features` to a `score`."""

    lexicon: Mapping[int, float]
    pipeline: PipelineModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the toxicity probability `score` for every row.

        Duplicate rows and null ids are preserved. The score depends only on the text, and null
        text is treated as empty.
        """
        return self._scored(docs.select("doc_id", "text")).select("row.doc_id", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, with all columns. Requires no shuffle."""
        return self._scored(docs).filter(F.col("score") < threshold).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.pipeline.save(f"{path}/pipeline")
        terms = [
            {"term": term, "weight": weight} for term, weight in self.lexicon.items()
        ]
        create_small_df(spark, terms, _LEXICON_SCHEMA).write.parquet(f"{path}/lexicon")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        lexicon = dict(spark.read.parquet(f"{path}/lexicon").collect())
        return cls(lexicon, PipelineModel.load(f"{path}/pipeline"))

    def _scored(self, docs: DataFrame) -> DataFrame:
        features = _build_feature_vector(sanitise_text(), self.lexicon)
        return self.pipeline.transform(
            docs.select(F.struct("*").alias("row"), features)
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    max_terms: int = 20_000,
    trees: int = 20,
    tree_depth: int = 3,
) -> ToxicityModel:
    """Fit on a uniform sample of at most `max_training_rows` of the `(doc_id, toxic)` labels.

    Labels other than 0 and 1, or with no matching document, are ignored. Texts are deduplicated and
    count as toxic if any copy is labelled toxic. The lexicon keeps the top `max_terms` terms by
    weight. If only one class remains, the model always predicts it; an empty sample scores 0.
    """
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).select(
        "doc_id", "toxic"
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels, max_training_rows, F.xxhash64("doc_id"))
    )
    sample = (
        select_texts(docs)
        .join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(F.max(F.col("toxic").cast("int")).alias("label"))
        .withColumn("draw", F.xxhash64("text"))
        .withColumn("fold", F.pmod("draw", F.lit(FOLDS)))
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        sample = stored(sample, f"{scratch_dir}/sample")
        counts = {
            row[:2]: row[2] for row in sample.groupBy("fold", "label").count().collect()
        }
        prior = sum(n for (_, label), n in counts.items() if label) / max(
            sum(counts.values()), 1
        )
        if prior in (0, 1):
            constant_scorer = SQLTransformer(
                statement=f"SELECT *, {prior}D AS score FROM __THIS__"
            )
            return ToxicityModel({}, PipelineModel([constant_scorer]))

        *out_of_fold_lexicons, lexicon = _learn_lexicons(sample, prior, max_terms)
        features = [
            sample.filter(F.col("fold") == fold).select(
                "draw",
                "fold",
                "label",
                _build_feature_vector(F.col("text"), fold_lexicon),
            )
            for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
        ]
        # The bounded feature table fits in one partition; sorting it makes training deterministic.
        features = (
            reduce(DataFrame.union, features)
            .repartition(1)
            .sortWithinPartitions("draw")
        )
        train_df = calibration_df = stored(features, f"{scratch_dir}/features")
        if len({(fold == 0, label) for fold, label in counts}) == 4:
            train_df, calibration_df = train_df.filter("fold > 0"), train_df.filter(
                "fold = 0"
            )
        gbt_model = GBTClassifier(
            maxIter=trees, maxDepth=tree_depth, stepSize=0.3, maxBins=128, seed=0
        ).fit(train_df)
        calibrator = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="score"
        ).fit(gbt_model.transform(calibration_df))
    return ToxicityModel(lexicon, PipelineModel([gbt_model, calibrator]))


def _build_feature_vector(text: Column, lexicon: Mapping[int, float]) -> Column:
    def extract_features(texts: pa.Array) -> pa.Array:
        return dense_features(texts, lexicon)

    return array_to_vector(F.arrow_udf(extract_features, "array<double>")(text)).alias(
        "features"
    )


def _learn_lexicons(
    sample: DataFrame, prior: float, max_terms: int
) -> list[dict[int, float]]:
    """Return the out-of-fold lexicon for each fold, followed by the lexicon for the full sample.

    A term's weight is the Wilson lower bound on the fraction of its evidence that comes from toxic
    texts. Only terms with a weight well above `prior` are included.
    """

    def compute_weight(held_out_fold: int) -> Column:
        evidence = F.when(F.col("fold") != held_out_fold, F.col("evidence"))
        toxic = F.sum(evidence * F.col("label"))
        total = F.sum(evidence)
        margin = _Z_SCORE * F.sqrt(toxic * (total - toxic) / total + _Z_SCORE**2 / 4)
        lower_bound = F.round(
            (toxic + _Z_SCORE**2 / 2 - margin) / (total + _Z_SCORE**2), 6
        )
        return F.when(lower_bound >= prior + _MIN_LIFT * (1 - prior), lower_bound)

    top_terms = (
        sample.select("fold", "label", "text")
        .mapInArrow(term_evidence, "fold LONG, label INT, term LONG, evidence DOUBLE")
        .groupBy("term")
        .agg(F.array(*map(compute_weight, range(FOLDS + 1))).alias("weights"))
        .filter(F.array_max("weights").isNotNull())
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    return [
        {term: weights[fold] for term, weights in top_terms if weights[fold]}
        for fold in range(FOLDS + 1)
    ]
