"""Jobs that watch pages, servers, clients and devices, on small made-up rows."""

import datetime as dt
import hashlib
import hmac

import pytest

from loglens.operators import clients, history, pages, servers
from loglens.operators.parse import parse_access_log
from loglens.sources.streams import MESSAGE_SCHEMA, landed_files
from loglens.streaming.failing_pages import incidents, run_failing_pages
from tests.conftest import lines_df


def line(ip, time, url="/a", status="200", seconds="0.010", day=2, method="GET"):
    return f'{ip} - - [{day:02}/May/2017:{time} +0000] "{method} {url} HTTP/1.1" {status} 5 {seconds}'


def parsed(spark, *lines, **kwargs):
    return parse_access_log(lines_df(spark, lines, **kwargs))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_page_flow_links_minutes_and_stops_at_the_gap(spark):
    requests = parsed(
        spark, line("c", "10:00:00"), line("c", "10:00:00", "/b"), line("c", "10:29:59"), line("c", "10:30:00", "/x", "404"),
        line("c", "10:59:59", "/b"), line("d", "10:00:30"), line("d", "10:01:00", "/b"))
    flow = pages.page_flow(requests.unionByName(requests))
    assert rows(flow) == [("/a", "/b", 2, 2, 1.0), ("/b", "/a", 1, 1, 1.0)]


def test_recovery_counts_the_limit_and_the_same_instant(spark):
    found = pages.failed_request_recovery(parsed(
        spark, line("c", "10:00:00", status="500"), line("c", "10:10:00"), line("c", "10:10:00", status="304"),
        line("c", "10:10:01", status="500"), line("d", "10:00:00", status="500"), line("d", "10:10:01"),
        line("e", "09:59:59", "/b", "404"), line("f", "09:59:59", "/b")))
    assert rows(found) == [("/a", 4, 2, 2, 300.0), ("/b", 1, 0, 1, None)]


def test_slowdowns_look_back_seven_days(spark):
    found = pages.page_slowdowns(parsed(
        spark, line("c", "10:00:00", day=1, seconds="0.900"), line("c", "10:00:00", day=2, seconds="0.010"),
        line("c", "11:00:00", day=2, seconds="0.030"), line("c", "10:00:00", day=9, seconds="0.040")))
    assert [r[2:] for r in rows(found)] == [(1, 900.0, 0, None, None), (2, 20.0, 1, 900.0, 20.0 / 900.0), (1, 40.0, 2, 20.0, 2.0)]


def test_baseline_leaves_out_the_day_itself_and_fills_silent_hours(spark):
    requests = parsed(spark, line("c", "10:00:00", day=1), line("c", "10:30:00", day=1), line("c", "10:00:00", day=2))
    found = servers.server_traffic_baseline(requests.unionByName(requests), dt.date(2017, 5, 1), dt.date(2017, 5, 3))
    by_hour = {(r.hour_start.day, r.hour_start.hour): (r.requests, r.usual) for r in found.collect()}
    assert len(by_hour) == 72 and by_hour[1, 9] == (0, 0.0)
    assert [by_hour[day, 10] for day in (1, 2, 3)] == [(2, 0.5), (1, 1.0), (0, 1.5)]
    one_day = servers.server_traffic_baseline(requests, dt.date(2017, 5, 1), dt.date(2017, 5, 1)).collect()
    assert len(one_day) == 24 and {r.usual for r in one_day} == {None}


def test_error_lines_are_taken_apart_or_set_aside(spark):
    good = ["2017/05/02 10:00:00 [error] 1#0: *7 open() failed, twice, client: 10.0.0.1, server: x, client: 9",
            "2017/05/02 09:00:00 [error] 1#0: *8 open() failed, twice, client: 10.0.0.2"]
    bad = ["2017/02/30 10:00:00 [error] 1#0: *7 open() failed, client: 10.0.0.1", "2017/05/02 10:00:00 [error] 1 #0: *7 m, client: a",
           "2017/05/02 10:00:00 [error] 1#0: *x m, client: a", "", None]
    errors = servers.error_lines(lines_df(spark, good + bad, log_file="/data/accesslog/h1/error.log.2017-05-02-10"))
    assert errors.where("seen_at IS NULL").count() == len(bad)
    [report] = servers.error_report(errors).collect()
    assert report[:5] == ("error", "open() failed, twice", 2, 2, 1) and report.first_seen < report.last_seen


def test_automated_clients_can_be_left_out(spark):
    requests = parsed(spark, *[line("probe", f"{h:02}:00:00") for h in range(10)], line("probe", "10:00:00", "/b"),
                      *[line("person", "10:00:00", f"/{i}") for i in range(11)], line("rare", "10:00:00"))
    found = clients.automated_clients(requests, min_requests=10)
    assert rows(found.where("automated").select("ip", "requests", "urls", "top_url", "hours_of_day")) == [("probe", 11, 2, "/a", 11)]
    assert {r.ip for r in clients.without_automated(requests, found).collect()} == {"person", "rare"}


# Secrets made up for the test: shorter and longer than a block of the hash.
@pytest.mark.parametrize("secret", ["made-up", "made-up" * 20])
def test_shared_requests_hide_clients_and_queries(spark, secret):
    requests = parsed(spark, line("10.0.0.1", "10:00:00", "/a?user=ann"), line("10.0.0.1", "10:00:00", status="2000"),
                      line("10.0.0.1", "10:00:00", method="10.0.0.1"))
    [shared] = clients.shareable_requests(requests.unionByName(requests), secret).collect()
    assert (shared.path, shared.client) == ("/a", hmac.new(secret.encode(), b"10.0.0.1", hashlib.sha256).hexdigest())
    with pytest.raises(ValueError):
        clients.shareable_requests(requests, "")


def test_devices_gain_and_lose_service(spark):
    def at(month, day, hour=0):
        return int(dt.datetime(2017, month, day, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)

    # The first device renews on the day its term ends, the second the day after; one id is too short.
    terms = spark.createDataFrame(
        [("00000000000A", 1, at(1, 10)), ("0x00000000000a", 1, at(4, 10)), ("00000000000b", 1, at(1, 10)), ("00000000000b", 1, at(4, 11)),
         ("0b", 1, at(1, 10)), (None, 1, at(1, 10)), ("00000000000c", 1, None)], "device_sn STRING, term_type INT, start_ms BIGINT")
    found = history.devices_in_service(terms, dt.date(2017, 4, 8), dt.date(2017, 4, 12))
    assert [r[1:] for r in found.orderBy("day").collect()] == [(2, 0, 0), (2, 0, 0), (1, 0, 1), (2, 1, 0), (2, 0, 0)]


def test_every_snapshot_can_be_rebuilt_from_changes(spark):
    snapshots = {1: {"a": 1, "": 2}, 4: {"a": 1, "b": 5}, 5: {"a": 3, "": 2}, 9: {"b": 1}}
    table = spark.createDataFrame([(b, w, n) for b, words in snapshots.items() for w, n in words.items()] + [(1, "a", 1)],
                                  "batch_id BIGINT, word STRING, n BIGINT")
    changes = history.snapshot_changes(table)
    assert rows(changes.where("batch_id = 5")) == [(5, "", "added", None, 2), (5, "a", "changed", 1, 3), (5, "b", "removed", 5, None)]
    for batch_id, words in snapshots.items():
        assert dict(rows(history.counts_as_of(changes, batch_id))) == words


def test_failing_pages_across_restarts(spark, tmp_path):
    """Runs of failures that span minutes, landings and repeated deliveries give one alert and one notice each."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    start = dt.datetime(2017, 5, 2, 10, tzinfo=dt.timezone.utc)

    def land(statuses, first):
        records = [(None, line("c", "10:00:00", status=s), "access-lines", 0, first + i, start + dt.timedelta(seconds=40 * (first + i)))
                   for i, s in enumerate(statuses)]
        spark.createDataFrame(records, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run_failing_pages(landed_files(spark, landing, MESSAGE_SCHEMA), out)
        return incidents(spark, out).orderBy("incident").collect()

    def at(offset):
        return (start + dt.timedelta(seconds=40 * offset)).replace(tzinfo=None)

    assert land(["500", "500", "200", "500", "404"], 0) == []
    assert [r[1:] for r in land(["404", "500"], 4)] == [(1, 3, at(5), None)]
    assert [r[1:] for r in land(["200", "500", "500", "500", "200", "500"], 6)] == [(1, 3, at(5), at(6)), (2, 3, at(9), at(10))]
    alerts = spark.read.parquet(f"{out}/alerts")
    assert sorted((r.batch_id, r.alerted_at) for r in alerts.collect()) == [(1, at(5)), (2, at(9))]
