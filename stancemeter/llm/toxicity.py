"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's vector is the sum of hashed embeddings of the word and of its first
letters, so inflected and compound forms share what was learned.  Filters of
several widths run over the word vectors, each keeps its largest value
anywhere in the text, and a logistic layer turns these maxima into a score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancemeter.llm.tables import documents, stored
from stancemeter.llm.words import word_hashes
from stancemeter.sources.files import read_table

BUCKETS = 1 << 18
PREFIXES = (4, 5)  # bytes of a word that have embeddings of their own
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6  # of each width
TRAINING_ROWS = 4000  # labelled documents the model is fitted on, at most
PARTS = 5  # of these documents; each part is scored by a model fitted on the others
LEAST_TOXIC = 10  # toxic documents that a language needs for a threshold of its own
EPOCHS = 4
BLOCK = 1 << 15  # words scored at a time
DEFAULT_THRESHOLD = 0.7
STEPS = 32  # of log-odds per unit, in which scores are counted
SCORED = "lang string, toxic int, score double"


def word_buckets(text: str | None) -> np.ndarray:
    """(words, 1 + prefixes) embedding rows of a text."""
    return (word_hashes(text, PREFIXES) % np.uint64(BUCKETS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """Embeddings, one filter bank per width, and the logistic layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # per width: (width, dimensions, filters)
    biases: list[np.ndarray]
    weights: np.ndarray
    intercept: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def maxima(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest value over the text, 0 at least, and the word at which it starts."""
        best = np.zeros(len(self.weights), np.float32)
        place = np.full(len(self.weights), -1)
        longest = len(self.filters)
        for start in range(0, len(buckets), BLOCK):
            words = self.embeddings[buckets[start:start + BLOCK + longest - 1]].sum(axis=1)
            count = min(BLOCK, len(buckets) - start)
            words = np.concatenate([words, np.zeros((longest - 1, words.shape[1]), np.float32)])
            for k, (bank, bias) in enumerate(zip(self.filters, self.biases)):
                values = sum(words[j:j + count] @ bank[j] for j in range(len(bank))) + bias
                top = values.argmax(axis=0)
                found = values[top, np.arange(FILTERS)]
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                better = found > best[own]
                best[own] = np.where(better, found, best[own])
                place[own] = np.where(better, top + start, place[own])
        return best, place

    def chance(self, buckets: np.ndarray) -> float:
        """The chance that a text is toxic; a text without words has one, too."""
        best, _ = self.maxima(buckets)
        return float(1 / (1 + np.exp(-(best @ self.weights + self.intercept))))


def _first_model(texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """Start from shrunken log-odds of each embedding row, which the first filter of a width reads."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    seen = np.zeros((2, BUCKETS), np.float32)
    for buckets, label in zip(texts, labels):
        seen[int(label), np.unique(buckets)] += 1
    odds = np.log((seen[1] + 5 * share) / (seen[0] + 5 * (1 - share))) - np.log(share / (1 - share))
    embeddings = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = odds
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for bank in filters:
        bank[:, 0, 0] = 1 / len(bank)
    count = len(WIDTHS) * FILTERS
    return ToxicityModel(
        embeddings, filters, [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        np.full(count, 0.1, np.float32), float(np.log(share / (1 - share))),
    )


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> ToxicityModel:
    """Fit the classifier with AdaGrad steps on one text after the other.

    A maximum has a gradient only at the words where it was found, so a
    step touches a few embedding rows.  With labels of one class, or none, the
    scores stay at that class's smoothed share.
    """
    rng = np.random.default_rng(seed)
    model = _first_model(texts, labels, rng)
    if len(set(labels.tolist())) < 2:
        model.weights[:] = 0
        return model
    layers = [model.weights, *model.filters, *model.biases]
    squares = [np.full_like(x, 0.1) for x in layers]
    row_squares = np.full(BUCKETS, 0.1, np.float32)
    intercept_square = 0.1
    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)):
            best, place = model.maxima(texts[i])
            error = 1 / (1 + np.exp(-(best @ model.weights + model.intercept))) - labels[i]
            steps = [error * best] + [np.zeros_like(x) for x in layers[1:]]
            down = error * model.weights
            for n in np.flatnonzero(place >= 0):
                k, f = divmod(int(n), FILTERS)
                bank = model.filters[k]
                rows = texts[i][place[n]:place[n] + len(bank)]
                steps[1 + k][:len(rows), :, f] = down[n] * model.embeddings[rows].sum(axis=1)
                steps[1 + len(WIDTHS) + k][f] = down[n]
                for row, slope in zip(rows, down[n] * bank[:, :, f]):
                    row_squares[row] += slope @ slope
                    model.embeddings[row] -= 0.05 * slope / np.sqrt(row_squares[row])[:, None]
            for layer, square, step in zip(layers, squares, steps):
                square += step * step
                layer -= 0.05 * step / np.sqrt(square)
            intercept_square += error * error
            model.intercept -= 0.05 * error / np.sqrt(intercept_square)
    return model


def calibrate(scored: DataFrame) -> dict[str | None, float]:
    """Per language the threshold that separates toxic texts from others best, by F1 score.

    ``scored`` has lang, toxic and score.  Its rows are counted in narrow steps of
    the score, so any number of them can be used.  Languages with fewer than
    ten toxic texts take the default.
    """
    inside = F.least(F.greatest("score", F.lit(1e-9)), F.lit(1 - 1e-9))
    step = F.floor(F.log(inside / (1 - inside)) * STEPS)
    counts = scored.groupBy("lang", step.alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("hits"),
        F.min("score").alias("low"), F.max("score").alias("high"),
    )
    by_lang = defaultdict(list)
    for row in counts.collect():
        by_lang[row.lang].append(row)
    found = {}
    for lang, rows in by_lang.items():
        rows.sort(key=lambda r: -r.step)
        hits = np.cumsum([r.hits for r in rows])
        if hits[-1] < LEAST_TOXIC:
            continue
        last = int((2 * hits / (np.cumsum([r.n for r in rows]) + hits[-1])).argmax())
        # Halfway between the last text rejected and the first one kept.
        below = rows[last + 1].high if last + 1 < len(rows) else 0.0
        found[lang] = (rows[last].low + below) / 2
    return found


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of the id, whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def _part_scores(
    spark: SparkSession, texts: list[np.ndarray], toxic: np.ndarray, langs: list[str | None], parts: np.ndarray
) -> DataFrame:
    """lang, toxic, score of the texts in all parts but the first, each part scored by a model fitted on the others."""
    shared = spark.sparkContext.broadcast((texts, toxic, langs, parts))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, toxic, langs, parts = shared.value
        for rows in batches:
            for part in rows["id"]:
                others, own = np.flatnonzero(parts != part), np.flatnonzero(parts == part)
                if not len(own):
                    continue
                model = fit([texts[i] for i in others], toxic[others])
                yield pd.DataFrame({
                    "lang": [langs[i] for i in own], "toxic": toxic[own].astype(int),
                    "score": [model.chance(texts[i]) for i in own],
                })

    return spark.range(1, PARTS, 1, PARTS - 1).mapInPandas(score, SCORED)


def _train_and_score(docs: DataFrame, labels: DataFrame, most: int) -> tuple[ToxicityModel, DataFrame]:
    """The model with its thresholds, and doc_id, lang, score of every row of ``docs``.

    Each text is scored once, where it is read; labels are matched with the scores, not with the texts.
    """
    spark = docs.sparkSession
    usable = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({
                "doc_id": rows["doc_id"], "toxic": rows["toxic"], "lang": rows["lang"],
                "buckets": [word_buckets(text).tobytes() for text in rows["text"]],
            })

    joined = docs.select("doc_id", "text", "lang").join(F.broadcast(picked), "doc_id")
    rows = joined.mapInPandas(hashed, "doc_id long, toxic int, lang string, buckets binary").collect()
    rows = sorted(rows, key=lambda r: (r.doc_id, bytes(r.buckets)))
    buckets = [np.frombuffer(r.buckets, np.int32).reshape(-1, 1 + len(PREFIXES)) for r in rows]
    toxic, langs = np.array([r.toxic for r in rows], np.float32), [r.lang for r in rows]
    parts = np.arange(len(rows)) % PARTS
    parts[most:] = 0  # repeated rows can exceed the bound
    model = fit([t for t, part in zip(buckets, parts) if part], toxic[parts > 0])
    first = [(langs[i], int(toxic[i]), model.chance(buckets[i])) for i in np.flatnonzero(parts == 0)]
    scores = stored(docs.select("doc_id", "lang", _score(spark, model)("text").alias("score")), "toxicity")
    rest = scores.join(usable.join(F.broadcast(picked), "doc_id", "left_anti"), "doc_id").select("lang", "toxic", "score")
    scored = rest.union(spark.createDataFrame(first, SCORED)).union(_part_scores(spark, buckets, toxic, langs, parts))
    model.thresholds = calibrate(scored)
    return model, scores


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents, and set the thresholds by all that are not held out.

    ``labels`` has doc_id and toxic (0 or 1; others are ignored).  Which
    documents the model is fitted on depends on a hash of their id.  No document
    counts for a threshold with the score of a model that was fitted on it.
    """
    return _train_and_score(docs, labels, most)[0]


def _score(spark: SparkSession, model: ToxicityModel) -> Callable[..., Column]:
    """The model as a function of a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.chance(word_buckets(text)) for text in batch], dtype="float64")

    return score


def threshold(lang: Column, model: ToxicityModel) -> Column:
    """The score from which on a text of this language is rejected."""
    pairs = [F.lit(x) for name, t in model.thresholds.items() if name is not None for x in (name, t)]
    own = F.create_map(*pairs)[lang] if pairs else F.lit(None)
    return F.coalesce(own, F.lit(model.thresholds.get(None, DEFAULT_THRESHOLD)))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity and rejected to every row of ``docs``, replacing columns of these names.

    The score depends on the text alone; missing text counts as empty.  A text
    is rejected from its language's threshold on.
    """
    scored = docs.withColumn("toxicity", _score(docs.sparkSession, model)("text"))
    return scored.withColumn("rejected", F.col("toxicity") >= threshold(F.col("lang"), model))


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that the model doesn't reject, with their columns as they are."""
    return docs.where(_score(docs.sparkSession, model)("text") < threshold(F.col("lang"), model))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Train on a folder's labels and score all its documents."""
    model, scores = _train_and_score(documents(spark, folder), read_table(spark, folder, "labels"), TRAINING_ROWS)
    return scores.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        (F.col("score") >= threshold(F.col("lang"), model)).alias("rejected"),
    )
