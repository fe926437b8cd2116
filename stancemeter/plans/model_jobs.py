"""Training, evaluation, persistence and the whole stance job.

``train`` is the training job: labelled comments, vocabulary, a seeded
train/test split, per-target cross-validation with a refit on the train
half, held-out AUC, and a saved bundle.  ``score_and_report`` adds scoring of
the whole corpus and the five reports.  The other functions expose single
steps of it over a folder of tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancemeter.operators import context, reports
from stancemeter.operators import features as feat
from stancemeter.operators import model as mdl
from stancemeter.operators.scoring import TARGETS, StanceModel
from stancemeter.plans import inputs
from stancemeter.session import new_work_dir
from stancemeter.sources import files

DEFAULT_SEED = 7


class EmptyVocabularyError(ValueError):
    """No feature term occurs in enough labelled comments to train on."""


@dataclass
class TrainingResult:
    model: StanceModel
    summary: DataFrame
    validation: DataFrame


def _terms(vocab: DataFrame, min_df: int) -> list[str]:
    terms = [r["term"] for r in vocab.orderBy("rank").select("term").collect()]
    if not terms:
        raise EmptyVocabularyError(
            f"no feature term occurs in at least {min_df} labelled comments; the models cannot be trained"
        )
    return terms


def train(
    spark: SparkSession,
    comments_df: DataFrame,
    labels_df: DataFrame,
    bundle_path: str,
    grid: tuple[float, ...] = (1.0,),
    folds: int = 5,
    max_iter: int = 10,
    min_df: int = feat.MIN_DOC_FREQ,
    seed: int = DEFAULT_SEED,
) -> TrainingResult:
    """Train both stance models, save them with vocabulary and thresholds, and summarize.

    The summary has one row per target: target, labelled_rows, positives,
    vocabulary_size, train_rows, test_rows and the refit model's test_auc.
    Only the capped vocabulary, the coefficients and per-target counts reach
    the driver.
    """
    table = inputs.labelled_training_table(comments_df, labels_df).persist()
    try:
        terms = _terms(feat.fit_vocabulary(table, min_df=min_df), min_df)
    except EmptyVocabularyError:
        table.unpersist()
        raise
    split = mdl.vectorize(mdl.split_train_test(table, seed=seed), terms)
    split = mdl.balance_training_rows(split, table.count()).persist()

    train_halves = mdl.assign_folds(split.where(F.col("half") == "train"), folds, seed + 1).persist()
    validation_rows, fits = mdl.cross_validate_all(train_halves, grid, folds, max_iter)
    missing = [t for t in TARGETS if t not in fits]
    if missing:
        raise ValueError(f"no training rows for targets {missing}")
    tested = None
    for target in TARGETS:
        test = split.where((F.col("target") == target) & (F.col("half") == "test")).select("target", "label", "x")
        part = mdl.probability(fits[target], test).select("target", "label", "score")
        tested = part if tested is None else tested.unionByName(part)
    test_aucs = {r["target"]: r["auc"] for r in mdl.auc_table(tested).collect()}
    train_halves.unpersist()

    model = mdl.stance_model_from_fits(spark, terms, fits)
    mdl.save_models(model, bundle_path)

    counts = {
        r["target"]: r
        for r in split.groupBy("target")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("label").alias("pos"),
            F.sum((F.col("half") == "train").cast("long")).alias("tr"),
            F.sum((F.col("half") == "test").cast("long")).alias("te"),
        )
        .collect()
    }
    summary_rows = [
        (
            t,
            int(counts[t]["n"]) if t in counts else 0,
            int(counts[t]["pos"] or 0) if t in counts else 0,
            len(terms),
            int(counts[t]["tr"] or 0) if t in counts else 0,
            int(counts[t]["te"] or 0) if t in counts else 0,
            test_aucs.get(t),
        )
        for t in TARGETS
    ]
    summary = spark.createDataFrame(
        summary_rows,
        "target string, labelled_rows bigint, positives bigint, vocabulary_size int, "
        "train_rows bigint, test_rows bigint, test_auc double",
    )
    validation = spark.createDataFrame(
        validation_rows, "target string, reg_param double, mean_auc double, chosen boolean"
    )
    split.unpersist()
    table.unpersist()
    return TrainingResult(model, summary, validation)


def train_stance_models(
    spark: SparkSession,
    comments_json: str,
    labels_csv: str,
    bundle_path: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train from the raw files (JSON-lines comments, CSV labels) and save the bundle."""
    comments_df = files.spread(files.scan_json(spark, comments_json))
    labels_df = files.scan_csv(spark, labels_csv)
    return train(spark, comments_df, labels_df, bundle_path, seed=seed).summary


def score_and_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole job: train, save, score every reportable comment once, write and return the reports.

    Scoring uses the fitted models directly (a per-row map, no shuffle); the
    five reports come from one grouping-sets aggregate over the scored rows,
    are kept once as Parquet, and are written as one CSV folder each.
    """
    out_dir = out_dir or new_work_dir(spark, "score-and-report")
    comments_df = inputs.comments(spark, folder)
    result = train(spark, comments_df, inputs.labels(spark, folder), f"{out_dir}/bundle")
    scored = context.scored_comments(
        comments_df, inputs.submissions(spark, folder), inputs.regions(spark, folder), result.model
    )
    reports.all_reports(scored).write.mode("overwrite").parquet(f"{out_dir}/reports")
    union = spark.read.parquet(f"{out_dir}/reports")
    write_report_files(union, f"{out_dir}/csv")
    return union


def write_report_files(union: DataFrame, out_dir: str) -> None:
    """Write each report of the (report, key, pos_prob, neg_prob) union as its own CSV folder."""
    for name, key in reports.REPORT_KEYS:
        part = union.where(F.col("report") == name)
        typed = files.report_schema(name)[0].dataType
        part = part.select(F.col("key").cast(typed).alias(key), "pos_prob", "neg_prob")
        files.sink_report_csv(part, f"{out_dir}/{name}")


def read_report_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the five report folders back into the (report, key, pos_prob, neg_prob) layout."""
    parts = [
        reports.report_as_keyed(name, files.scan_report_csv(spark, f"{out_dir}/{name}", name))
        for name, _ in reports.REPORT_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_corpus_with_saved_models(
    spark: SparkSession, folder: str, bundle_path: str, out_path: str
) -> DataFrame:
    """Score the corpus with a saved bundle and write the per-comment table as Parquet.

    The write replaces any earlier or partial output at ``out_path``.
    """
    model = mdl.load_models(spark, bundle_path)
    scored = context.scored_comments(
        inputs.comments(spark, folder), inputs.submissions(spark, folder), inputs.regions(spark, folder), model
    )
    scored.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


# ------------------------------------------------------------- single steps

def labelled_training_table(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.training_table(spark, folder)


def training_frame(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.training_frame(inputs.training_table(spark, folder))


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """label_class, rows: join_labels rows per stance class; all three classes always present."""
    from stancemeter.operators import prepare

    joined = prepare.binarize_labels(prepare.join_labels(inputs.labels(spark, folder), inputs.comments(spark, folder)))
    cls = (
        F.when(F.col("positive") == 1, "positive").when(F.col("negative") == 1, "negative").otherwise("neither")
    )
    counted = joined.groupBy(cls.alias("label_class")).agg(F.count(F.lit(1)).alias("n"))
    classes = spark.createDataFrame([("positive",), ("negative",), ("neither",)], "label_class string")
    return classes.join(counted, "label_class", "left").select(
        "label_class", F.coalesce("n", F.lit(0)).cast("long").alias("rows")
    )


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.vocabulary(spark, folder)


def split_train_test(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return mdl.split_train_test(inputs.training_table(spark, folder), seed=seed).select("target", "id", "half")


def _train_halves(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED):
    table = inputs.training_table(spark, folder).persist()
    terms = _terms(feat.fit_vocabulary(table), feat.MIN_DOC_FREQ)
    split = mdl.vectorize(mdl.split_train_test(table, seed=seed), terms)
    split = mdl.balance_training_rows(split, table.count()).persist()
    split.count()
    table.unpersist()
    return terms, split


def fit_classifier(spark: SparkSession, folder: str, reg_param: float = 1.0, max_iter: int = 100) -> DataFrame:
    """target, term, coefficient, intercept of each target's model fitted on its train half."""
    terms, split = _train_halves(spark, folder)
    tables = []
    for target in TARGETS:
        rows = split.where((F.col("target") == target) & (F.col("half") == "train"))
        fitted = mdl.fit_classifier(rows, reg_param, max_iter)
        tables.append(mdl.coefficient_table(spark, target, fitted, terms))
    split.unpersist()
    return tables[0].unionByName(tables[1])


def evaluate_auc(spark: SparkSession, folder: str) -> DataFrame:
    """target, n_pos, n_neg, auc of the fixed-weight model on all labelled rows."""
    model = inputs.stand_in(spark, folder)
    from stancemeter.operators.scoring import score_comments

    table = inputs.training_table(spark, folder).withColumn("body", F.sha2("body", 256))
    key = ("id", "body", "labeldjt", "positive", "negative")
    scored = score_comments(table.select(*key, "features"), model, key=key)
    per_target = scored.select(F.lit("positive").alias("target"), F.col("positive").alias("label"),
                               F.col("p_pos").alias("score")).unionByName(
        scored.select(F.lit("negative").alias("target"), F.col("negative").alias("label"),
                      F.col("p_neg").alias("score")))
    return mdl.auc_table(per_target)


def cross_validate(
    spark: SparkSession,
    folder: str,
    grid: tuple[float, ...] = (1.0,),
    folds: int = 5,
    max_iter: int = 100,
    bundle_path: str | None = None,
) -> DataFrame:
    """target, reg_param, mean_auc, chosen for each target over the grid (train halves).

    Each target is then fitted on its whole train half with the chosen value, and
    the models are saved as a bundle at ``bundle_path``.
    """
    terms, split = _train_halves(spark, folder)
    halves = mdl.assign_folds(split.where(F.col("half") == "train"), folds, DEFAULT_SEED + 1).persist()
    rows, fits = mdl.cross_validate_all(halves, grid, folds, max_iter)
    mdl.save_models(mdl.stance_model_from_fits(spark, terms, fits), bundle_path or new_work_dir(spark, "searched"))
    halves.unpersist()
    split.unpersist()
    return spark.createDataFrame(rows, "target string, reg_param double, mean_auc double, chosen boolean")


def grid_search_reg_param(spark: SparkSession, folder: str, grid: tuple[float, ...] = (0.01, 0.1, 1.0)) -> DataFrame:
    return cross_validate(spark, folder, grid)


def save_models(spark: SparkSession, folder: str, bundle_path: str | None = None) -> DataFrame:
    """Train, save the bundle twice to the same place, and list what the saved copy holds."""
    bundle_path = bundle_path or new_work_dir(spark, "bundle")
    result = train(spark, inputs.comments(spark, folder), inputs.labels(spark, folder), bundle_path)
    mdl.save_models(result.model, bundle_path)
    return mdl.bundle_parts(spark, bundle_path)


def load_models(spark: SparkSession, folder: str, bundle_path: str | None = None) -> DataFrame:
    """Save the fixed-weight bundle, load it in a new session, and flag comments with it."""
    from stancemeter.functions import keys
    from stancemeter.operators import prepare
    from stancemeter.operators.prepare import quote_or_sarcasm_free
    from stancemeter.operators.scoring import flag_sentiment, score_comments
    from stancemeter.operators.text import ngram_features

    bundle_path = bundle_path or new_work_dir(spark, "bundle")
    mdl.save_models(inputs.stand_in(spark, folder), bundle_path)
    fresh = spark.newSession()
    loaded = mdl.load_models(fresh, bundle_path)
    key = ("id", "retrieved_on", "link_id")
    comments = inputs.comments(fresh, folder)
    c = comments.select(*key, "body").where(quote_or_sarcasm_free(F.col("body")))
    scored = score_comments(ngram_features(c, "body").drop("body"), loaded, key=key)
    posts = inputs.submissions(fresh, folder).select(F.col("id").alias("submission_id"))
    joined = prepare.join_posts(
        scored, posts, keys.strip_id_prefix(F.col("link_id")), "submission_id",
        prepare.hot_posts(comments), ("id", "retrieved_on"),
    )
    flagged = flag_sentiment(joined, loaded.thresholds["positive"], loaded.thresholds["negative"])
    return flagged.select(F.col("id").alias("comment_id"), "submission_id", "p_pos", "p_neg", "pos_flag", "neg_flag")


def score_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a bundle, then score the whole corpus from the saved copy alone."""
    work = new_work_dir(spark, "saved-scoring")
    train(spark, inputs.comments(spark, folder), inputs.labels(spark, folder), f"{work}/bundle")
    return score_corpus_with_saved_models(spark, folder, f"{work}/bundle", f"{work}/scored")
