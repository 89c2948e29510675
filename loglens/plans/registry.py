"""Named analyses over the parsed access log, and a registry users extend.

An analysis is any function ``parsed DataFrame -> DataFrame``.  Jobs pick
analyses by name, so a configuration file can list them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from loglens.operators import reports

Analysis = Callable[[DataFrame], DataFrame]

_REGISTRY: dict[str, Analysis] = {}


def register_analysis(name: str) -> Callable[[Analysis], Analysis]:
    """Decorator: make ``fn`` available to jobs under ``name``."""

    def wrap(fn: Analysis) -> Analysis:
        _REGISTRY[name] = fn
        return fn

    return wrap


def analysis(name: str) -> Analysis:
    try:
        return _REGISTRY[name]
    except KeyError:
        raise KeyError(f"no analysis named {name!r}; known: {sorted(_REGISTRY)}") from None


def analysis_names() -> list[str]:
    return sorted(_REGISTRY)


def run_analysis(parsed: DataFrame, name: str) -> DataFrame:
    """Apply the named analysis with ``DataFrame.transform``."""
    return parsed.transform(analysis(name))


for _name, _fn in {
    "url_hits": reports.url_hits,
    "ip_hits": reports.ip_hits,
    "failed_requests": reports.failed_requests,
    "ajax_requests": reports.ajax_requests,
    "post_requests": reports.post_requests,
    "get_requests": reports.get_requests,
    "daily_page_views": reports.daily_page_views,
    "daily_latency": reports.daily_latency,
    "daily_data_usage": reports.daily_data_usage,
    "daily_url_summary": reports.daily_url_summary,
}.items():
    register_analysis(_name)(_fn)


register_analysis("status_classes")(reports.daily_status_classes)
register_analysis("ip_error_rates")(reports.ip_error_rates)
