"""Sources and sinks: round trips, save modes, the Parquet cache and quarantined lines."""

import bz2
import json
import os

import pytest

from stancemeter import schemas
from stancemeter.sources import files


def _comment(i, **over):
    row = {
        "id": f"c{i}", "link_id": "t3_p1", "parent_id": "t3_p1", "author": "u", "community": "k",
        "body": f"line {i}\twith tab\nand émoji 🙂", "created_utc": 1545000000 + i, "retrieved_on": 1546000000,
        "score": i - 3, "author_flair_text": None, "controversiality": 0, "gilded": 0, "edited": None,
        "stickied": False, "distinguished": None,
    }
    row.update(over)
    return row


def _write_lines(path, lines, compress=True):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode("utf-8")
    with open(path, "wb") as f:
        f.write(bz2.compress(data) if compress else data)


def test_scan_json_declared_schema_and_extra_fields(spark, tmp_dir):
    rows = [_comment(i) for i in range(5)]
    rows[1].pop("body")
    rows[2]["extra_field"] = "kept when asked"
    _write_lines(f"{tmp_dir}/in/part-0.json.bz2", [json.dumps(r) for r in rows])
    df = files.scan_json(spark, f"{tmp_dir}/in")
    assert df.schema == schemas.COMMENTS
    got = {r.id: r for r in df.collect()}
    assert got["c1"].body is None
    assert got["c0"].body == "line 0\twith tab\nand émoji 🙂"
    wide = files.scan_json(spark, f"{tmp_dir}/in", keep_extra=True)
    assert "extra_field" in wide.columns


def test_scan_csv_keeps_strings_as_written(spark, tmp_dir):
    path = f"{tmp_dir}/labels.csv"
    with open(path, "w") as f:
        f.write('Input_id,labeldem,labelgop,labeldjt\na,1,0, -1\nb,,0,1.0\nc,0,0,"?"\n')
    got = {r.Input_id: r for r in files.scan_csv(spark, path).collect()}
    assert got["a"].labeldjt == " -1"
    assert got["b"].labeldem is None and got["b"].labeldjt == "1.0"
    assert got["c"].labeldjt == "?"


def test_sink_parquet_modes(spark, tmp_dir):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    path = f"{tmp_dir}/out"
    files.sink_parquet(df, path)
    with pytest.raises(Exception):
        files.sink_parquet(spark.createDataFrame([(2, "b")], "n int, s string"), path)
    assert [r.n for r in spark.read.parquet(path).collect()] == [1]
    files.sink_parquet(df, path, "append")
    assert spark.read.parquet(path).count() == 2
    files.sink_parquet(spark.createDataFrame([(3, "c")], "n int, s string"), path, "overwrite")
    assert [r.n for r in spark.read.parquet(path).collect()] == [3]


def test_load_cached_cold_warm_and_half_present(spark, tmp_dir):
    _write_lines(f"{tmp_dir}/comments/part-0.json.bz2", [json.dumps(_comment(i)) for i in range(4)])
    cache = f"{tmp_dir}/cache/comments.parquet"
    cold = files.load_cached(spark, f"{tmp_dir}/comments", cache, schemas.COMMENTS)
    assert cold.count() == 4
    assert os.path.isdir(cache)
    warm = files.load_cached(spark, f"{tmp_dir}/missing-json", cache, schemas.COMMENTS)
    assert warm.count() == 4
    assert not os.path.exists(f"{tmp_dir}/cache/submissions.parquet")


def test_load_cached_surfaces_a_broken_copy(spark, tmp_dir):
    broken = f"{tmp_dir}/cache/comments.parquet"
    os.makedirs(broken)
    with open(f"{broken}/part-0.parquet", "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception):
        files.load_cached(spark, f"{tmp_dir}/none", broken, schemas.COMMENTS).collect()


def test_quarantine_finds_each_damaged_line(spark, tmp_dir):
    # Made-up damaged records for the test: cut short, not an object, wrong type, missing keys.
    good = [json.dumps(_comment(i)) for i in range(6)]
    bad = {
        2: good[2][:15],
        3: "[1, 2, 3]",
        5: json.dumps(_comment(5, score="abc")),
        7: json.dumps({k: v for k, v in _comment(7).items() if k != "id"}),
        8: json.dumps(_comment(8, created_utc=None)),
    }
    lines = []
    for n in range(1, 10):
        lines.append(bad.get(n, json.dumps(_comment(100 + n, body=None))))
    _write_lines(f"{tmp_dir}/raw/a.json.bz2", lines)
    _write_lines(f"{tmp_dir}/raw/b.json", good, compress=False)
    loaded, quarantined = files.quarantine_malformed_records(spark, f"{tmp_dir}/raw", f"{tmp_dir}/q")
    got = {(r.file, r.line_number): r.raw_line for r in quarantined.collect()}
    assert got == {("a.json.bz2", n): bad[n] for n in bad}
    assert loaded.count() == 9 - len(bad) + len(good)


def test_report_csv_round_trip(spark, tmp_dir):
    import datetime as dt

    day = spark.createDataFrame(
        [(dt.date(2018, 12, 5), 1 / 3, 0.1), (None, 0.5, 0.25)], "date date, pos_prob double, neg_prob double"
    )
    files.sink_report_csv(day, f"{tmp_dir}/day")
    files.sink_report_csv(day, f"{tmp_dir}/day")
    with open([os.path.join(f"{tmp_dir}/day", p) for p in os.listdir(f"{tmp_dir}/day") if p.endswith(".csv")][0]) as f:
        assert f.readline().strip() == "date,pos_prob,neg_prob"
    back = files.scan_report_csv(spark, f"{tmp_dir}/day", "day")
    assert sorted(back.collect(), key=repr) == sorted(day.collect(), key=repr)
    assert files.scan_report_csv(spark, f"{tmp_dir}/day", "day", ["date", "pos_prob"]).columns == ["date", "pos_prob"]


def test_quotes_and_line_breaks_inside_csv_fields(spark, tmp_dir):
    with open(f"{tmp_dir}/a.csv", "w") as f:
        f.write('id,note\n1,"say ""hi"", ok"\n2,"two\nlines"\n')
    rows = [tuple(r) for r in files.scan_csv(spark, f"{tmp_dir}/a.csv", multi_line=True).collect()]
    assert rows == [("1", 'say "hi", ok'), ("2", "two\nlines")]


def test_wrong_json_types_and_trailing_text_are_quarantined(spark, tmp_dir):
    good = '{"id":"a","link_id":"t3_b","body":"x","created_utc":1,"score":2,"retrieved_on":3}'
    bad = [good.replace('"x"', '{"x":1}'), good.replace('"a"', "7"), good + " more"]
    # Lines damaged on purpose for this test.
    with open(f"{tmp_dir}/c.json", "w") as f:
        f.write("\n".join([good, *bad]))
    kept, out = files.quarantine_malformed_records(spark, f"{tmp_dir}/c.json", f"{tmp_dir}/out", required=("id",))
    assert [r.id for r in kept.collect()] == ["a"]
    assert sorted(r.line_number for r in out.collect()) == [2, 3, 4]
