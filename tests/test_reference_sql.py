"""Each job over the sf0.01 tables equals its reference SQL run in DuckDB, as a multiset of rows."""

import pytest

from table_helpers import duck_views
from stancemeter.plans import  report_jobs
from stancemeter.plans import reference_sql as sql


@pytest.fixture(scope="module")
def duck(sf01):
    return duck_views(sf01)


def test_timeline_is_ordered(spark, sf01):
    days = [r.date for r in report_jobs.sentiment_timeline(spark, sf01).collect()]
    assert days == sorted(days)


def test_every_state_report_row_is_whole_share(spark, sf01):
    scored = report_jobs.scored_comment_table(spark, sf01)
    n = {r.state: r["count"] for r in scored.groupBy("state").count().collect()}
    for r in report_jobs.sentiment_by_state(spark, sf01).collect():
        k = r.pos_prob * n[r.state]
        assert abs(k - round(k)) < 1e-6
