"""URL keys on made-up request URLs."""

from loglens.functions.urls import normalize_url, url_host

UNCHANGED = ["/a", "/a?", "/a?ref=x", "/a?R=1", "/a?x=1&&y=2", "/a?x=1?", "", None]
CHANGED = {
    "/a?r=1": "/a",
    "/a?user=7": "/a",
    "/a?id=1&r=2&z=3": "/a?id=1&z=3",
    "/a?x=1&": "/a?x=1",
    "/a?&": "/a",
    "/a?&r=1": "/a?",
    "/q?r=0.5&&x=1": "/q?&x=1",
    "/a?caf%C3%A9=1&r=2": "/a?caf%C3%A9=1",
    "/路径?名=值&r=9": "/路径?名=值",
}


def _apply(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "u STRING")
    return {r.u: r.n for r in df.select("u", normalize_url("u").alias("n")).collect()}


def test_unchanged(spark):
    got = _apply(spark, UNCHANGED)
    for v in UNCHANGED:
        assert got[v] == v


def test_changed(spark):
    got = _apply(spark, list(CHANGED))
    for raw, expected in CHANGED.items():
        assert got[raw] == expected, raw


def test_host(spark):
    cases = {
        "http://cdn1.example.test/a?x": "cdn1.example.test",
        "https://h_1.example.test:8080/a": "h_1.example.test",
        "http://bad host/a": "bad host",
        "http://h?x=1": "h",
        "http://h": "h",
        "/relative/path": None,
        "/a?next=http://x/": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "url STRING")
    got = {r.url: r.h for r in df.select("url", url_host("url").alias("h")).collect()}
    assert got == cases


def test_exact_parameter_names(spark):
    cases = {
        "/a?r=1&user=7": "/a?user=7",
        "/a?_=123&id=1&r": "/a?id=1",
        "/a?rr=1&r=2": "/a?rr=1",
        "/a?r=1": "/a",
        "/a?": "/a?",
    }
    df = spark.createDataFrame([(k,) for k in cases], "u STRING")
    got = {r.u: r.n for r in df.select("u", normalize_url("u", exact_names=["r", "_"]).alias("n")).collect()}
    assert got == cases


def python_rule(url):
    """The cache-buster rule written directly in Python, for comparison."""
    if url is None:
        return None
    q = url.find("?")
    if url == "" or q < 0 or q == len(url) - 1:
        return url
    base, query = url[:q], url[q + 1:]
    pieces = query.split("&")
    while pieces and pieces[-1] == "":
        pieces.pop()
    kept = [p for p in pieces if "r=" not in p]
    return base + "?" + "&".join(kept) if kept else base


def test_rule_matches_python_on_generated_urls(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    urls = []

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet="/a?&r=Rx", max_size=14))
    def collect(u):
        urls.append(u)

    collect()
    df = spark.createDataFrame([(u,) for u in urls], "u STRING")
    got = {r.u: r.n for r in df.select("u", normalize_url("u").alias("n")).collect()}
    for u in urls:
        assert got[u] == python_rule(u), u
