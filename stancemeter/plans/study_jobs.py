"""Studies that say how far the stance shares and the models behind them can be trusted.

Unless a study trains models of its own, it scores with the fixed-weight model
over the vocabulary fitted on the folder's labels, as the reports do.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancemeter.functions import keys
from stancemeter.operators import context, evidence, prepare, replies
from stancemeter.operators import features as feat
from stancemeter.operators import model as mdl
from stancemeter.operators.scoring import DEFAULT_THRESHOLDS, TARGETS, flag_sentiment, score_comments
from stancemeter.operators.text import ngram_features
from stancemeter.plans import inputs, report_jobs
from stancemeter.session import work_root

# Bodies that stand for a comment that is gone.
PLACEHOLDERS = ("", "[deleted]", "[removed]")


def reply_depth_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of flagged comments at each reply depth: does stance change as a discussion goes on?"""
    depths = replies.reply_depths(inputs.comments(spark, folder))
    return replies.sentiment_by_depth(report_jobs.scored_comment_table(spark, folder), depths)


def reply_stance_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """How often replies share the stance of the comment they answer, over each comment's latest snapshot."""
    scored = context.latest_scored(
        inputs.comments(spark, folder), inputs.submissions(spark, folder), inputs.stand_in(spark, folder), ("parent_id",)
    )
    return replies.reply_stance_pairs(flag_sentiment(scored))


def decisive_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The terms to which comments owe their flags."""
    comments = inputs.comments(spark, folder)
    posts = inputs.submissions(spark, folder).select(F.col("id").alias("_post"))
    rows = comments.where(prepare.quote_or_sarcasm_free(F.col("body")))
    placed = prepare.join_posts(
        rows.select("id", "retrieved_on", "link_id"), posts, keys.strip_id_prefix(F.col("link_id")), "_post",
        prepare.hot_posts(comments), ("id", "retrieved_on"),
    )
    copies = placed.groupBy("id", "retrieved_on").agg(F.count(F.lit(1)).alias("rows"))
    snapshots = rows.select("id", "retrieved_on", "body").dropDuplicates(["id", "retrieved_on"])
    return evidence.decisive_terms(ngram_features(snapshots, "body"), copies, inputs.stand_in(spark, folder))


def comments_to_label(spark: SparkSession, folder: str, length: int = evidence.QUEUE_LENGTH) -> DataFrame:
    """The unlabelled comments that would teach the models most: two queues for the next round of hand labelling."""
    comments = inputs.comments(spark, folder)
    scored = context.latest_scored(
        comments, inputs.submissions(spark, folder), inputs.stand_in(spark, folder), usable=~F.col("body").isin(*PLACEHOLDERS)
    )
    labelled = inputs.labels(spark, folder).select(F.col("Input_id").alias("id")).distinct()
    return evidence.labelling_queues(scored.join(labelled, "id", "left_anti"), comments, DEFAULT_THRESHOLDS, length)


def threshold_tradeoffs(spark: SparkSession, folder: str) -> DataFrame:
    """What each probability threshold would catch, and wrongly flag, among labelled comments."""
    table = inputs.training_table(spark, folder).withColumn("body", F.sha2("body", 256))
    key = ("id", "body", "labeldjt", *TARGETS)
    scored = score_comments(table.select(*key, "features"), inputs.stand_in(spark, folder), key=key)
    cells = F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("label"), F.col(evidence.PROBABILITY[t]).alias("score"))
        for t in TARGETS
    ]))
    return evidence.threshold_tradeoffs(scored.select(cells.alias("_cell")).select("_cell.*"))


def _at_once(function, tasks: Iterable) -> list:
    """Results of independent Spark jobs that are submitted together."""
    tasks = list(tasks)
    with ThreadPoolExecutor(max_workers=max(1, min(len(tasks), mdl.MAX_CONCURRENT_FITS))) as pool:
        return list(pool.map(function, tasks))


def ageing_of_models(
    comments: DataFrame,
    labels: DataFrame,
    reg_param: float = 1.0,
    max_iter: int = 100,
    min_df: int = feat.MIN_DOC_FREQ,
) -> DataFrame:
    """target, trained_through, tested_month, train_rows, test_rows, test_positives, test_auc.

    For each month but the last one model per target learns from all labelled
    comments up to then, with a vocabulary of its own, and is tested on every
    later month.  Terms are counted once per month, and each window adds up the
    counts of its months.  test_auc is NULL where a class is missing among the
    learning or the test rows, or no term is frequent enough.
    """
    spark = comments.sparkSession
    work_root(spark)
    month = F.date_format(keys.epoch_to_date(F.col("created_utc")), "yyyy-MM")
    table = inputs.labelled_training_table(comments, labels, ("created_utc",))
    table = table.select("features", *TARGETS, month.alias("month")).checkpoint()
    terms = feat.term_document_frequency(table, by=("month",)).checkpoint()
    sizes = table.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(t).alias(t) for t in TARGETS])
    sizes = {row.month: row for row in sizes.collect()}
    months = sorted(sizes)
    tested, summary = [], []
    for place, last in enumerate(months[:-1], 1):
        until = [sizes[m] for m in months[:place]]
        rows = sum(r.rows for r in until)
        known = terms.where(F.col("month") <= last).groupBy("term").agg(
            F.sum("doc_freq").alias("doc_freq"), F.sum("total_count").alias("total_count")
        )
        vocabulary = [r.term for r in feat.rank_terms(known, min_df).orderBy("rank").select("term").collect()]
        for t in TARGETS:
            summary += [(t, last, m, rows, sizes[m].rows, sizes[m][t]) for m in months[place:]]
        both = [t for t in TARGETS if vocabulary and 0 < sum(r[t] for r in until) < rows]
        if not both:
            continue
        vectors = mdl.vectorize(table, vocabulary).drop("features")
        learning = mdl.balance_training_rows(vectors.where(F.col("month") <= last), rows).persist()
        fits = _at_once(lambda t, own=learning: mdl.fit_classifier(own.withColumn("label", F.col(t)), reg_param, max_iter), both)
        learning.unpersist()
        tested += [
            mdl.probability(fit, vectors.where(F.col("month") > last)).select(
                F.lit(t).alias("target"), F.lit(last).alias("trained_through"), F.col("month").alias("tested_month"),
                F.col(t).alias("label"), "score",
            )
            for t, fit in zip(both, fits)
        ]
    schema = """target string, trained_through string, tested_month string, train_rows bigint, test_rows bigint,
    test_positives bigint"""
    found = spark.createDataFrame(summary, schema)
    if not tested:
        return found.withColumn("test_auc", F.lit(None).cast("double"))
    scored = tested[0]
    for part in tested[1:]:
        scored = scored.union(part)
    pair = ["target", "trained_through", "tested_month"]
    return found.join(mdl.auc_table(scored, group=pair).select(*pair, F.col("auc").alias("test_auc")), pair, "left")


def model_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """How well models trained on past comments judge those of later months."""
    return ageing_of_models(inputs.comments(spark, folder), inputs.labels(spark, folder))


@F.udf(VectorUDT())
def with_number(terms, number):
    """The vector with one more number at its end.

    ``VectorAssembler`` would describe every term in the column's metadata, which each task of each optimizer
    step then has to read.
    """
    return Vectors.sparse(terms.size + 1, [*terms.indices, terms.size], [*terms.values, float(number)])


VOTES = {"terms": None, "terms+comment_score": "c_score", "terms+submission_score": "s_score"}


def trial_of_vote_features(
    comments: DataFrame,
    submissions: DataFrame,
    labels: DataFrame,
    reg_param: float = 1.0,
    max_iter: int = 100,
    seed: int = 7,
    min_df: int = feat.MIN_DOC_FREQ,
) -> DataFrame:
    """target, features, labelled_rows, positives, train_rows, test_rows, test_auc of models with and without votes.

    Per target three models learn from the same half of the labelled comments:
    from term counts, and from these with the comment's or the post's votes as
    one more number.  Comments without a post or without one of the votes are left out for
    all.  test_auc is NULL where the learning or the test half lacks a class.
    """
    spark = comments.sparkSession
    work_root(spark)
    known = feat.fit_vocabulary(inputs.labelled_training_table(comments, labels), min_df=min_df)
    vocabulary = [r.term for r in known.orderBy("rank").select("term").collect()]
    posts = submissions.select(F.col("id").alias("_post"), F.col("score").alias("s_score")).where("s_score is not null")
    rows = inputs.labelled_training_table(
        comments.where("score is not null").withColumnRenamed("score", "c_score"), labels, ("link_id", "c_score")
    )
    rows = rows.join(posts, keys.strip_id_prefix(F.col("link_id")) == F.col("_post")).drop("link_id", "_post")
    split = mdl.split_train_test(rows, seed=seed, identity=("id", "body", "labeldjt", "c_score", "s_score"))
    split = split.select("target", "label", "half", "features", "_k.c_score", "_k.s_score")
    vectors = mdl.vectorize(split, vocabulary, out="terms").drop("features").checkpoint() if vocabulary else split.checkpoint()
    sizes = vectors.groupBy("target").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").alias("ones"), F.count_if(F.col("half") == "train").alias("train"),
        F.sum(F.when(F.col("half") == "train", F.col("label")).otherwise(0)).alias("train_ones"),
    )
    sizes = {r.target: r for r in sizes.collect()}

    def trial(task: tuple[str, str]) -> DataFrame:
        target, name = task
        x = with_number("terms", VOTES[name]) if VOTES[name] else F.col("terms")
        own = vectors.where(F.col("target") == target).withColumn("x", x)
        learning = mdl.balance_training_rows(own.where("half = 'train'").select("label", "x"), sizes[target].rows).persist()
        fit = mdl.fit_classifier(learning, reg_param, max_iter)
        learning.unpersist()
        return mdl.probability(fit, own.where("half = 'test'")).select("target", F.lit(name).alias("features"), "label", "score")

    able = [t for t in sizes if vocabulary and 0 < sizes[t].train_ones < sizes[t].train]
    aucs = {}
    if able:
        parts = _at_once(trial, [(t, name) for t in able for name in VOTES])
        scored = parts[0]
        for part in parts[1:]:
            scored = scored.union(part)
        aucs = {(r.target, r.features): r.auc for r in mdl.auc_table(scored, group=["target", "features"]).collect()}
    found = []
    for t in TARGETS:
        count, ones, train = (sizes[t].rows, sizes[t].ones, sizes[t].train) if t in sizes else (0, 0, 0)
        found += [(t, name, count, ones, train, count - train, aucs.get((t, name))) for name in VOTES]
    return spark.createDataFrame(
        found, "target string, features string, labelled_rows bigint, positives bigint, train_rows bigint, "
        "test_rows bigint, test_auc double",
    )


def vote_feature_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Would comment or post votes help the models?"""
    return trial_of_vote_features(
        inputs.comments(spark, folder), inputs.submissions(spark, folder), inputs.labels(spark, folder)
    )


def label_doubts(
    comments: DataFrame,
    labels: DataFrame,
    reg_param: float = 1.0,
    max_iter: int = 100,
    folds: int = 5,
    seed: int = 7,
    min_df: int = feat.MIN_DOC_FREQ,
) -> DataFrame:
    """target, label, rank, id, held_out: every hand label, most doubtful first.

    Per target the labelled comments are dealt into ``folds`` by id, and each gets its
    probability from a model fitted on the other folds.  held_out is NULL where those
    lack a class, or no term is frequent enough.
    """
    spark = comments.sparkSession
    work_root(spark)
    table = inputs.labelled_training_table(comments, labels).select("id", "features", *TARGETS)
    vocabulary = [r.term for r in feat.fit_vocabulary(table, min_df=min_df).orderBy("rank").select("term").collect()]
    vectors = mdl.vectorize(table, vocabulary).drop("features") if vocabulary else table.drop("features")
    dealt = {t: F.floor(mdl.uniform(seed, "fold", F.lit(t), F.col("id")) * folds).cast("int").alias(f"{t}_fold") for t in TARGETS}
    vectors = vectors.select("*", *dealt.values()).checkpoint()

    def judge(task: tuple[str, int]) -> DataFrame:
        target, fold = task
        own = vectors.withColumnRenamed(target, "label").withColumnRenamed(f"{target}_fold", "fold")
        learning = own.where(F.col("fold") != fold)
        rows, ones = learning.agg(F.count(F.lit(1)), F.sum("label")).first()
        held = own.where(F.col("fold") == fold)
        if vocabulary and rows and 0 < ones < rows:
            learning = mdl.balance_training_rows(learning.select("label", "x"), rows).persist()
            held = mdl.probability(mdl.fit_classifier(learning, reg_param, max_iter), held, out="held_out")
            learning.unpersist()
        else:
            held = held.withColumn("held_out", F.lit(None).cast("double"))
        return held.select(F.lit(target).alias("target"), "id", "label", "held_out")

    parts = _at_once(judge, [(t, fold) for t in TARGETS for fold in range(folds)])
    return evidence.doubtful_labels(reduce(DataFrame.union, parts))


def suspect_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The hand labels that are probably wrong: those that models which never saw the comment contradict."""
    return label_doubts(inputs.comments(spark, folder), inputs.labels(spark, folder))
