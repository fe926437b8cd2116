"""Stance models and how comments are scored with them.

A ``StanceModel`` holds the vocabulary and, for each target, a linear model:
term weights and an intercept, with the probability threshold used to flag a
comment.  The weights may come from a fitted Spark ML logistic regression or
from a fixed table.

Scoring takes one of two routes, both inside the JVM:

* fitted models: ``CountVectorizerModel`` turns each bag into a sparse count
  vector (the vocabulary is broadcast inside the transformer) and the two
  ``LogisticRegressionModel`` transforms give probabilities.  Every step is a
  per-row map, so scoring adds no shuffle and works on a stream as well;
* weight tables: the same count vectors, multiplied by each target's weights and
  summed within the row.  This is a per-row map as well.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancemeter.operators.features import MAX_VOCABULARY, vocabulary_frame

TARGETS = ("positive", "negative")
# Probability above which a comment is flagged, per target.
DEFAULT_THRESHOLDS = {"positive": 0.2, "negative": 0.25}
# The fixed-weight model: weights in sixty-fourths from an MD5 of the term,
# prefixed 'p' for the positive model and 'n' for the negative one.
STAND_IN_PREFIX = {"positive": "p", "negative": "n"}
STAND_IN_INTERCEPT = -1.25


@dataclass
class StanceModel:
    """Vocabulary, per-target weights and intercepts, and flag thresholds.

    ``weights`` has columns term, w_positive, w_negative (one row per
    vocabulary term).  ``fitted`` holds the Spark ML models when the weights
    came from training; scoring then uses them directly.  Vocabulary and weights
    are prepared for scoring once; for others, make another model.
    """

    vocabulary: list[str]
    weights: DataFrame
    intercepts: dict[str, float]
    thresholds: dict[str, float] = field(default_factory=lambda: dict(DEFAULT_THRESHOLDS))
    fitted: dict[str, LogisticRegressionModel] | None = None

    def vocabulary_frame(self, spark: SparkSession) -> DataFrame:
        return vocabulary_frame(spark, self.vocabulary)

    @cached_property
    def vectorizer(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(self.vocabulary, inputCol="features", outputCol="_x")

    @cached_property
    def weight_vectors(self) -> dict[str, DenseVector]:
        """Each target's weights in the order of the vocabulary, 0 for a term without one."""
        own = {r.term: r for r in self.weights.select("term", *[f"w_{t}" for t in TARGETS]).collect()}
        return {t: Vectors.dense([(own[v][f"w_{t}"] or 0.0) if v in own else 0.0 for v in self.vocabulary]) for t in TARGETS}


def stand_in_weight(term: Column, target: str) -> Column:
    """Weight of a term in the fixed model: (x mod 9 - 4) / 64, x from the first 4 hex digits of MD5."""
    digest = F.md5(F.concat(F.lit(STAND_IN_PREFIX[target]), term))
    x = F.conv(F.substring(digest, 1, 4), 16, 10).cast("bigint")
    return ((x % 9) - 4).cast("double") / F.lit(64.0)


def stand_in_model(spark: SparkSession, vocabulary: DataFrame) -> StanceModel:
    """The fixed-weight model over a fitted vocabulary (term, rank).

    It checks scoring and reporting with exactly known weights; it does not
    learn anything.  Only the capped vocabulary reaches the driver.
    """
    terms = [r.term for r in vocabulary.orderBy("rank").select("term").collect()]
    if len(terms) > MAX_VOCABULARY:
        raise ValueError("vocabulary exceeds the cap")
    vocab = vocabulary_frame(spark, terms)
    weights = vocab.select(
        "term",
        stand_in_weight(F.col("term"), "positive").alias("w_positive"),
        stand_in_weight(F.col("term"), "negative").alias("w_negative"),
    )
    intercepts = {t: STAND_IN_INTERCEPT for t in TARGETS}
    return StanceModel(terms, weights, intercepts)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score_comments(
    df: DataFrame,
    model: StanceModel,
    features: str = "features",
    key: tuple[str, ...] | None = None,
) -> DataFrame:
    """Add ``p_pos`` and ``p_neg`` for each row's feature bag; drop the bag.

    With fitted models every input column is kept.  With a weight table only
    the ``key`` columns are kept, and a row without a bag has no probabilities.
    """
    if model.fitted:
        return _score_fitted(df, model, features)
    if key is None:
        key = tuple(c for c in df.columns if c != features)
    return _score_weights(df, model, features, key)


def _vectorized(df: DataFrame, model: StanceModel, features: str) -> DataFrame:
    # Without the description of every term, which each later step would copy on the driver.
    return model.vectorizer.copy().setInputCol(features).transform(df).withMetadata("_x", {})


def _score_fitted(df: DataFrame, model: StanceModel, features: str) -> DataFrame:
    out = _vectorized(df, model, features)
    for target, short in (("positive", "pos"), ("negative", "neg")):
        lr = model.fitted[target].copy()
        lr.setFeaturesCol("_x")
        lr.setProbabilityCol(f"_prob_{short}")
        lr.setRawPredictionCol(f"_raw_{short}")
        lr.setPredictionCol(f"_pred_{short}")
        out = lr.transform(out)
        out = out.withColumn(f"p_{short}", vector_to_array(F.col(f"_prob_{short}"))[1])
        out = out.drop(f"_prob_{short}", f"_raw_{short}", f"_pred_{short}")
    return out.drop("_x", features)


def term_effects(df: DataFrame, model: StanceModel, features: str = "features") -> DataFrame:
    """Add what the vocabulary terms in each bag contribute, in place of the bag.

    ``places`` holds the terms' places in the vocabulary, and ``effect_positive`` and
    ``effect_negative`` their occurrences times their weight, in the same order.
    All are NULL for a row without a bag.
    """
    if not model.vocabulary:
        none = F.when(F.col(features).isNotNull(), F.array())
        places = none.cast("array<int>").alias("places")
        return df.select("*", places, *[none.cast("array<double>").alias(f"effect_{t}") for t in TARGETS]).drop(features)
    known = df.withColumn("_bag", F.col(features).isNotNull())
    out = _vectorized(known.withColumn(features, F.coalesce(features, F.array().cast("array<string>"))), model, features)
    for t in TARGETS:
        out = ElementwiseProduct(scalingVec=model.weight_vectors[t], inputCol="_x", outputCol=f"_{t}").transform(out)
    return out.select(
        *[c for c in df.columns if c != features],
        F.when(F.col("_bag"), F.unwrap_udt("_x")["indices"]).alias("places"),
        *[F.when(F.col("_bag"), F.unwrap_udt(f"_{t}")["values"]).alias(f"effect_{t}") for t in TARGETS],
    )


def margin(model: StanceModel, target: str) -> Column:
    """A row's log-odds of the target, from its ``term_effects``."""
    return F.aggregate(f"effect_{target}", F.lit(0.0), lambda total, effect: total + effect) + model.intercepts[target]


def _score_weights(df: DataFrame, model: StanceModel, features: str, key: tuple[str, ...]) -> DataFrame:
    effects = term_effects(df.select(*key, features), model, features)
    return effects.select(
        *key, sigmoid(margin(model, "positive")).alias("p_pos"), sigmoid(margin(model, "negative")).alias("p_neg")
    )


def flag_sentiment(
    df: DataFrame,
    pos_threshold: float = DEFAULT_THRESHOLDS["positive"],
    neg_threshold: float = DEFAULT_THRESHOLDS["negative"],
) -> DataFrame:
    """Add 0/1 ``pos_flag`` and ``neg_flag``: probability strictly above its threshold."""
    return df.withColumn("pos_flag", (F.col("p_pos") > F.lit(pos_threshold)).cast("int")).withColumn(
        "neg_flag", (F.col("p_neg") > F.lit(neg_threshold)).cast("int")
    )
