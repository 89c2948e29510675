"""Golden access-log lines (made up for the test) and the reports they must give, report zone UTC."""

import datetime as dt

import pytest

from loglens.operators import parse, quantiles, reports
from tests.conftest import lines_df

GOLDEN = [
    '192.0.2.1 - - [02/May/2017:02:49:39 +0000] "POST /api/list.action?r=0.1 HTTP/1.1" 200 242 0.010',
    '192.0.2.1 - - [02/May/2017:09:00:00 +0000] "POST /api/list.action?r=0.2 HTTP/1.1" 200 763 1.001',
    "192.0.2.2 - - [12/May/2017:21:13:32 +0800] GET /static/a.css?version=3%20b HTTP/1.1 304 - 0.001",
    '192.0.2.2 - - [12/May/2017:12:30:00 +0800] "GET /home?id=1&user=7 HTTP/1.1" 200 1000 0.002',
    '192.0.2.10 - - [12/May/2017:03:00:00 +0800] "GET /q.spr? HTTP/1.1" 200 - 0.005',
    '192.0.2.10 - - [12/May/2017:04:00:00 +0000] "GET /missing HTTP/1.1" 404 10 0.003',
    '192.0.2.1 - - [02/May/2017:10:00:00 +0000] "POST /api/list.action HTTP/1.1" 200 0',
    '192.0.2.3 - - [not-a-time +0000] "HEAD /ping HTTP/1.1" 200 4 0.001',
    "truncated line",
]


@pytest.fixture(scope="module")
def parsed(spark):
    return parse.parse_access_log(lines_df(spark, GOLDEN)).cache()


def _pairs(df, key, value):
    return [(r[key], r[value]) for r in df.collect()]


def test_parse_keeps_eight_rows(parsed):
    rows = {r.line_no: r for r in parsed.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert rows[4].day == dt.date(2017, 5, 12)
    assert rows[4].ts == dt.datetime(2017, 5, 12, 4, 30)
    assert rows[7].process_ms is None and rows[7].parse_error == "no_latency"
    assert rows[8].ts is None and rows[8].day is None and "bad_time" in rows[8].parse_error
    assert rows[2].process_ms == 1000
    assert rows[5].bytes == 0
    assert rows[3].method == "GET" and rows[3].protocol == "HTTP/1.1"
    assert rows[1].parse_error is None


def test_ip_hits(parsed):
    got = reports.ip_hits(parsed).orderBy("hits", "ip")
    assert _pairs(got, "ip", "hits") == [("192.0.2.3", 1), ("192.0.2.10", 2), ("192.0.2.2", 2), ("192.0.2.1", 3)]


def test_url_reports(parsed):
    order = ["hits", "url"]
    assert sorted(_pairs(reports.failed_requests(parsed), "url", "hits")) == [
        ("/missing", 1), ("/static/a.css?version=3%20b", 1)]
    assert dict(_pairs(reports.ajax_requests(parsed), "url", "hits")) == {"/api/list.action": 3, "/q.spr?": 1}
    assert _pairs(reports.post_requests(parsed).orderBy(*order), "url", "hits") == [("/api/list.action", 3)]
    assert dict(_pairs(reports.get_requests(parsed), "url", "hits")) == {"/home?id=1": 1, "/q.spr?": 1}


def test_daily_summary(parsed):
    got = {(r.day, r.url): (r.views, r.avg_ms, r.kb) for r in reports.daily_url_summary(parsed).collect()}
    assert got == {
        (None, "/ping"): (1, 1, 0.0),
        (dt.date(2017, 5, 2), "/api/list.action"): (3, 505, 1.01),
        (dt.date(2017, 5, 11), "/q.spr?"): (1, 5, 0.0),
        (dt.date(2017, 5, 12), "/home?id=1"): (1, 2, 1.0),
    }


def test_daily_reports_agree_with_summary(parsed):
    summary = {(r.day, r.url): (r.views, r.avg_ms, r.kb) for r in reports.daily_url_summary(parsed).collect()}
    views = {(r.day, r.url): r.views for r in reports.daily_page_views(parsed).collect()}
    latency = {(r.day, r.url): (r.views, r.avg_ms) for r in reports.daily_latency(parsed).collect()}
    usage = {(r.day, r.url): r.kb for r in reports.daily_data_usage(parsed).collect()}
    assert set(summary) == set(views) == set(latency) == set(usage)
    for key, (v, avg, kb) in summary.items():
        assert views[key] == v and latency[key] == (v, avg) and usage[key] == kb


def test_failed_plus_successful_is_parsed(parsed):
    assert reports.failed(parsed).count() + reports.successful(parsed).count() == parsed.count()


def test_quantiles_on_golden(parsed):
    got = {r.url: r for r in quantiles.url_latency_quantiles(parsed).collect()}
    assert got["/api/list.action"].requests == 2
    assert got["/api/list.action"].p50_ms == 10
    assert got["/api/list.action"].p99_ms == 1000


def test_request_day_edges(spark):
    lines = [
        'h - - [12/May/2017:23:30:00 -0500] "GET /a HTTP/1.1" 200 1 0.1',
        'h - - [2/May/2017:01:00:00 +0000] "GET /a HTTP/1.1" 200 1 0.1',
        'h - - [32/May/2017:01:00:00 +0000] "GET /a HTTP/1.1" 200 1 0.1',
        'h - - [12/May/2017:01:00:00 junk] "GET /a HTTP/1.1" 200 1 0.1',
        'h - - [12/May/2017:12:30:00 +0530] "GET /a HTTP/1.1" 200 1 0.1',
    ]
    got = {r.line_no: (r.ts, r.day) for r in parse.request_day(lines_df(spark, lines)).collect()}
    assert got[1][1] == dt.date(2017, 5, 13)
    assert got[2] == (None, None)  # a day has two digits
    assert got[3] == (None, None)
    assert got[4] == (None, None)
    assert got[5][0] == dt.datetime(2017, 5, 12, 7, 0)
    shanghai = {r.line_no: r.day for r in parse.request_day(lines_df(spark, lines), "Asia/Shanghai").collect()}
    assert shanghai[1] == dt.date(2017, 5, 13) and shanghai[5] == dt.date(2017, 5, 12)


def test_field_conversions(spark):
    lines = [
        'h - - [12/May/2017:01:00:00 +0000] "GET /a HTTP/1.1" 200 1005 1.001',
        'h - - [12/May/2017:01:00:00 +0000] "GET /a HTTP/1.1" 200 12k 0.0019',
        'h - - [12/May/2017:01:00:00 +0000] "GET /a HTTP/1.1" 200 - -',
        'h - - [12/May/2017:01:00:00 +0000] "GET /a HTTP/1.1" 200 7 NaN',
    ]
    got = {r.line_no: (r.bytes, r.process_ms) for r in parse.parse_access_log(lines_df(spark, lines)).collect()}
    assert got == {1: (1005, 1000), 2: (None, 1), 3: (0, None), 4: (7, None)}


def test_kilobyte_rounding(spark):
    df = spark.createDataFrame([(1005,), (1004,), (5,), (4,), (None,)], "b BIGINT")
    got = [r.kb for r in df.select(reports.kilobytes(df.b).alias("kb")).collect()]
    assert got == [1.01, 1.0, 0.01, 0.0, None]


def test_server_log(spark):
    lines = [
        "1.2.3.4 - - [02/May/2017:02:49:39 +0000] GET /a HTTP/1.1 200",
        "1.2.3.4 - -  x GET /a HTTP/1.1 abc",
        "1.2.3.4 - - [x y GET /a HTTP/1.1 99999999999",
        "1.2.3.4 - - [x GET /a HTTP/1.1 ",
        "short line",
        "1.2.3.4 - - [x y GET /a HTTP/1.1  tail",
    ]
    got = {r.line_no: (r.ip, r.log_time, r.is_valid) for r in parse.parse_server_log(lines_df(spark, lines)).collect()}
    assert got[1] == ("1.2.3.4", "02/May/2017:02:49:39", True)
    assert got[2] == ("1.2.3.4", "", False)
    assert got[3][2] is False
    assert 4 not in got and 5 not in got
    assert got[6] == ("1.2.3.4", "x", True)


def test_reports_from_cube_match_direct(spark):
    parsed = parse.parse_access_log(lines_df(spark, GOLDEN * 3 + ['h - - [x y "GET /q.action?r=1 HTTP/1.1" 500 12k']))
    cube = reports.access_cube(parsed)
    direct = {
        "failed": reports.failed_requests(parsed), "ajax": reports.ajax_requests(parsed),
        "post": reports.post_requests(parsed), "get": reports.get_requests(parsed),
        "pv_average_time": reports.daily_latency(parsed),
        "data_usage": reports.daily_data_usage(parsed),
    }
    for kind, expected in direct.items():
        got = reports.report_from_cube(cube, kind)
        cols = sorted(got.columns)
        assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(
            map(tuple, expected.select(cols).collect()), key=str), kind


def test_huge_values_do_not_overflow(spark):
    big = 9_000_000_000_000_000_000
    lines = [f'h - - [02/May/2017:02:49:39 +0000] "GET /a HTTP/1.1" 200 {big} 1.0'] * 3
    row = reports.daily_url_summary(parse.parse_access_log(lines_df(spark, lines))).first()
    assert row.views == 3 and row.avg_ms == 1000
    assert row.kb == float(3 * big) / 1000
