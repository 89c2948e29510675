"""Property tests over generated log lines (made up for the test)."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.operators import parse, reports
from tests.conftest import lines_df

TOKEN = st.sampled_from([
    "-", "[02/May/2017:02:49:39", "[32/May/2017:00:00:00", "[not-a-time", "+0000]", "junk]", '"GET', "get", '"POST',
    "/a?r=1", "/b?id=2&r=3&", "/c?", "http://h_1 .test/x", "HTTP/1.1\"", "200", "304", "404", "12k", "1005", "NaN",
    "0.001", "1.001", "", "\t", "é次", "x" * 30,
])
LINE = st.lists(TOKEN, min_size=0, max_size=14).map(" ".join)


@settings(max_examples=15, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=25))
def test_parse_never_fails_and_reports_add_up(spark, lines):
    parsed = parse.parse_access_log(lines_df(spark, lines)).cache()
    rows = parsed.collect()
    assert len(rows) == sum(1 for v in lines if len([t for t in v.rstrip(" ").split(" ")]) >= 10 and v.strip(" ") != "")
    failed = sum(r.hits for r in reports.failed_requests(parsed).collect())
    ok = sum(r.views for r in reports.daily_page_views(parsed).collect())
    assert failed + ok == len(rows)
    for r in rows:
        assert (r.parse_error is None) == (r.ts is not None and r.bytes is not None and r.process_ms is not None)
    parsed.unpersist()


@settings(max_examples=8, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=30), st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, lines, parts):
    df = lines_df(spark, lines)
    a = Counter(map(tuple, reports.daily_url_summary(parse.parse_access_log(df)).collect()))
    b = Counter(map(tuple, reports.daily_url_summary(parse.parse_access_log(df.repartition(parts))).collect()))
    assert a == b
