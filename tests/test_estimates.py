"""Estimating jobs stay within their stated error against exact answers on the sf0.01 tables."""

import os

import pytest

from loglens.plans import access_jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_unique_ip_estimate_within_five_percent(spark, tables):
    exact = {r.day: (r.unique_ips, r.requests) for r in access_jobs.daily_unique_ips(spark, tables).collect()}
    est = {r.day: (r.unique_ips_est, r.requests) for r in access_jobs.approx_daily_unique_ips(spark, tables).collect()}
    assert set(exact) == set(est)
    for day, (n, requests) in exact.items():
        assert est[day][1] == requests
        assert abs(est[day][0] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_allowance(spark, tables):
    parsed = access_jobs._parsed(spark, tables)
    values = {}
    for r in parsed.where("status = '200' AND process_ms IS NOT NULL").select("url", "process_ms").collect():
        values.setdefault(r.url, []).append(r.process_ms)
    approx = {r.url: r for r in access_jobs.approx_url_latency_quantiles(spark, tables).collect()}
    assert set(approx) == set(values)
    for url, vs in values.items():
        vs.sort()
        n = len(vs)
        allowance = max(1, int(0.01 * n))
        assert approx[url].requests == n
        for q, got in ((0.5, approx[url].p50_ms), (0.95, approx[url].p95_ms), (0.99, approx[url].p99_ms)):
            target = -(-int(q * 1000) * n // 1000)
            below = sum(1 for v in vs if v < got)
            at_or_below = sum(1 for v in vs if v <= got)
            assert got in vs
            assert below <= target + allowance and at_or_below >= target - allowance, (url, q)
