"""Streaming jobs: restarts neither lose nor repeat rows, and results equal the batch jobs."""

import json
import os
import shutil

from stancemeter.operators import context, reports
from stancemeter.operators.scoring import StanceModel
from stancemeter.streaming import jobs


def _model(spark):
    weights = spark.createDataFrame(
        [("good", 1.5, -0.5), ("bad", -0.5, 1.5), ("", 0.0, 0.0)], "term string, w_positive double, w_negative double"
    )
    return StanceModel(["good", "bad", ""], weights, {"positive": -1.0, "negative": -1.0})


def _rows(start, n):
    out = []
    for i in range(start, start + n):
        out.append({
            "id": f"c{i % 7}", "link_id": f"t3_p{i % 3}", "parent_id": "t3_p0", "author": "u", "community": "k",
            "body": ["good day", "bad bad news", "&gt; quoted", None, "so good /s", "meh"][i % 6],
            "created_utc": 1545000000 + 86400 * (i % 4), "retrieved_on": 1546000000 + i, "score": i % 5,
            "author_flair_text": ["Texas", None, "texas"][i % 3],
        })
    return out


def _drop_file(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(json.dumps(r) for r in rows) + "\n")


def _tables(spark):
    subs = spark.createDataFrame([("p0", 10), ("p1", None)], "id string, score long")
    regions = spark.createDataFrame([("Texas", "TX", "state")], "name string, postal string, kind string")
    return subs, regions


def test_scoring_stream_survives_restart(spark, tmp_dir):
    src, table, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/scored", f"{tmp_dir}/ckpt"
    subs, regions = _tables(spark)
    model = _model(spark)
    _drop_file(src, "a.json", _rows(0, 20))
    _drop_file(src, "b.json", _rows(20, 20))
    jobs.streaming_score_comments(spark, src, subs, regions, model, table, ckpt)
    _drop_file(src, "c.json", _rows(40, 25))
    jobs.streaming_score_comments(spark, src, subs, regions, model, table, ckpt)
    streamed = jobs.streaming_score_comments(spark, src, subs, regions, model, table, ckpt).drop("retrieved_on")

    every = spark.read.schema(
        "id string, link_id string, parent_id string, author string, community string, body string, "
        "created_utc long, retrieved_on long, score long, author_flair_text string"
    ).json(src)
    batch = context.scored_comments(every, subs, regions, model)
    assert sorted(streamed.collect(), key=repr) == sorted(batch.collect(), key=repr)

    daily = jobs.streaming_daily_sentiment(spark, table, f"{tmp_dir}/daily", f"{tmp_dir}/ckpt-daily")
    assert sorted(daily.collect()) == sorted(reports.sentiment_by_day(batch).collect())

    posts = jobs.streaming_submission_sentiment(spark, table, f"{tmp_dir}/posts", f"{tmp_dir}/ckpt-posts")
    assert sorted(posts.collect()) == sorted(reports.sentiment_by_submission(batch).collect())

    latest = jobs.merge_scored_snapshots(spark, table, f"{tmp_dir}/latest", f"{tmp_dir}/ckpt-latest")
    keyed = {r.comment_id: r.retrieved_on for r in latest.collect()}
    want = {}
    for r in spark.read.parquet(table).collect():
        want[r.comment_id] = max(want.get(r.comment_id, 0), r.retrieved_on)
    assert keyed == want


def test_daily_counts_resume_without_double_counting(spark, tmp_dir):
    src, table = f"{tmp_dir}/src", f"{tmp_dir}/scored"
    subs, regions = _tables(spark)
    model = _model(spark)
    _drop_file(src, "a.json", _rows(0, 30))
    jobs.streaming_score_comments(spark, src, subs, regions, model, table, f"{tmp_dir}/c1")
    first = jobs.streaming_daily_sentiment(spark, table, f"{tmp_dir}/daily", f"{tmp_dir}/c2")
    assert first.count() > 0
    _drop_file(src, "b.json", _rows(30, 30))
    jobs.streaming_score_comments(spark, src, subs, regions, model, table, f"{tmp_dir}/c1")
    again = jobs.streaming_daily_sentiment(spark, table, f"{tmp_dir}/daily", f"{tmp_dir}/c2")
    batch = reports.sentiment_by_day(spark.read.parquet(table))
    assert sorted(again.collect()) == sorted(batch.collect())


def _copy_without_last_commit(checkpoint, copy):
    """What a stream finds that stopped after writing a batch and before recording it."""
    shutil.copytree(checkpoint, copy)
    done = sorted((int(n), n) for n in os.listdir(f"{copy}/commits") if n.isdigit())
    for name in (done[-1][1], f".{done[-1][1]}.crc"):
        if os.path.exists(f"{copy}/commits/{name}"):
            os.remove(f"{copy}/commits/{name}")
    return copy


def test_readers_count_a_replayed_batch_once(spark, tmp_dir):
    src, table = f"{tmp_dir}/src", f"{tmp_dir}/scored"
    subs, regions = _tables(spark)
    model = _model(spark)

    def read():
        daily = jobs.streaming_daily_sentiment(spark, table, f"{tmp_dir}/daily", f"{tmp_dir}/c2")
        posts = jobs.streaming_submission_sentiment(spark, table, f"{tmp_dir}/posts", f"{tmp_dir}/c3")
        return sorted(daily.collect()), sorted(posts.collect())

    _drop_file(src, "a.json", _rows(0, 12))
    jobs.streaming_score_comments(spark, src, subs, regions, model, table, f"{tmp_dir}/c1")
    read()
    again = _copy_without_last_commit(f"{tmp_dir}/c1", f"{tmp_dir}/c1-again")
    jobs.streaming_score_comments(spark, src, subs, regions, model, table, again)
    _drop_file(src, "b.json", [r | {"body": "bad bad"} for r in _rows(12, 9)])
    scored = jobs.streaming_score_comments(spark, src, subs, regions, model, table, again)
    assert read() == (
        sorted(reports.sentiment_by_day(scored).collect()), sorted(reports.sentiment_by_submission(scored).collect())
    )


def test_keyed_table_stays_in_few_folders_and_survives_a_stop(spark, tmp_dir, monkeypatch):
    table, want = f"{tmp_dir}/keyed", {}
    assert all(len(jobs._folders(table, n)) <= 7 * 4 for n in range(1, 4096)) and len(jobs._folders(table, 1000)) == 13
    monkeypatch.setattr(jobs, "FAN_IN", 3)
    for batch in range(19):
        rows = [(k, batch) for k in range(batch % 5, 20, 4)]
        want |= dict(rows)
        changes = spark.createDataFrame(rows, "k int, v int").coalesce(1)
        if batch in (8, 13):  # stopped while its folder was written; the batch comes again
            changes.write.parquet(f"{table}/_writing-stopped{batch}")
        jobs.write_changes(table, batch, changes, "k")
        jobs.write_changes(table, batch, spark.createDataFrame([(0, -1)], "k int, v int"), "k")
    found = jobs.read_keyed_table(spark, table, "k")
    assert dict(map(tuple, found.collect())) == want
    folders = {os.path.basename(os.path.dirname(f)) for f in found.inputFiles()}
    assert folders == {"upto-19", "upto-18", "upto-9"}


def test_no_batch_gathers_posts_or_regions_on_the_driver(spark, tmp_dir, monkeypatch):
    plans = []
    publish = jobs.publish

    def keep_plan(df, folder, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        publish(df, folder, name)

    monkeypatch.setattr(jobs, "publish", keep_plan)
    _drop_file(f"{tmp_dir}/src", "a.json", _rows(0, 20))
    subs, regions = _tables(spark)
    subs.write.parquet(f"{tmp_dir}/posts")
    subs = spark.read.parquet(f"{tmp_dir}/posts")
    jobs.streaming_score_comments(spark, f"{tmp_dir}/src", subs, regions, _model(spark), f"{tmp_dir}/scored", f"{tmp_dir}/ckpt")
    assert len(plans) == 1 and "Broadcast" not in plans[0]
