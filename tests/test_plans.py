"""Shape of the physical plans the main jobs run."""

import contextlib
import io
import re

from stancemeter.operators import reports
from stancemeter.plans import report_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scored_table_pushes_filters_and_prunes_columns(spark, sf01):
    plan = _plan(reports.all_reports(report_jobs.scored_comment_table(spark, sf01)))
    comment_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "comments.parquet" in line]
    reportable = [line for line in comment_scans if "StringStartsWith(body" in line]
    assert reportable, "the quote and sarcasm filter is not pushed into the scan"
    for line in reportable:
        assert "Not(StringContains(body,/s))" in line
        read = line.split("ReadSchema:")[1]
        for unused in ("author:", "community:", "parent_id", "gilded", "stickied", "distinguished"):
            assert unused not in read
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Expand [") == 1


def _formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_keyed_shuffle_carries_the_body(spark, sf01):
    # The test tables are single row groups, so their scans are spread round-robin over the
    # cores first; that exchange exists only for narrow scans.  Every keyed shuffle must be
    # free of comment bodies.
    text = _formatted(reports.all_reports(report_jobs.scored_comment_table(spark, sf01)))
    sections = re.split(r"\n(?=\(\d+\) )", text)
    exchanges = [
        sec for sec in sections
        if re.match(r"\(\d+\) Exchange", sec) and "RoundRobinPartitioning" not in sec
    ]
    assert exchanges
    for sec in exchanges:
        inputs = re.search(r"Input \[\d+\]: \[(.*)\]", sec)
        assert inputs and "body#" not in inputs.group(1), sec
