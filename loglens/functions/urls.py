"""URL keys: cache-buster removal and host extraction."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parameter_pattern(exact_names: list[str] | None) -> str:
    """Regex for one ``&``-prefixed query piece to drop."""
    if not exact_names:
        return r"&[^&]*r=[^&]*"
    names = "|".join(re.escape(n) for n in exact_names)
    return rf"&(?:{names})(?:=[^&]*)?(?=&|$)"


def normalize_url(url: Column | str, exact_names: list[str] | None = None) -> Column:
    """Drop every query parameter that contains ``r=`` so cache-busted requests share one key.

    The URL is unchanged when it is empty, has no ``?``, or its first ``?``
    is its last character.  Otherwise the query (text after the first
    ``?``) is split at ``&``; trailing empty pieces are dropped, inner and
    leading empty pieces are kept.  Pieces containing ``r=`` anywhere
    (case-sensitive: ``user=7`` goes, ``R=1`` stays) are removed.  If any
    piece remains the result is ``base?piece&piece``, else ``base`` alone.

    Implemented with string functions instead of an array lambda so the
    expression is code-generated.  Trailing ``&`` are trimmed; a query
    without ``r=`` then needs nothing more (no regex runs, the common case).
    Otherwise every piece is prefixed with ``&`` and the pieces matching
    ``&[^&]*r=[^&]*`` are deleted; what is left, less its first ``&``, is
    the kept query.

    ``exact_names`` switches to a stricter rule: only parameters whose name
    is exactly one of these (``r``, ``_``) are dropped, so ``user=7`` stays.
    """
    u = _col(url)
    qpos = F.instr(u, "?")
    base = F.substring_index(u, "?", 1)
    query = _trim_trailing_ampersands(F.substr(u, qpos + F.lit(1)))
    unchanged = (qpos == F.lit(0)) | (qpos == F.length(u))
    kept = F.regexp_replace(F.concat(F.lit("&"), query), _parameter_pattern(exact_names), "")
    # "&a&b" -> "?a&b", "&" -> "?", "" -> "": the kept query with its separator, or nothing.
    rebuilt = F.concat(base, F.regexp_replace(kept, "^&", "?"))
    result = (
        F.when(u.isNull(), F.lit(None).cast("string"))
        .when(unchanged, u)
        .when(query == F.lit(""), base)
    )
    if not exact_names:
        # Fast path: a query without "r=" loses nothing but its trailing "&", so no regex runs.
        result = result.when(~F.contains(query, F.lit("r=")), F.concat(base, F.lit("?"), query))
    return result.otherwise(rebuilt)


def _trim_trailing_ampersands(text: Column) -> Column:
    """``text`` without the ``&`` characters at its end (no regex)."""
    return F.rtrim(text, F.lit("&"))


def url_host(url: Column | str) -> Column:
    """Host of an absolute URL ``scheme://host/...``: the text after ``://`` up to ``/``, ``?``, ``:`` or the end.

    Taken as written, even with ``_`` or a space, where ``parse_url`` would
    give NULL.  NULL for relative URLs.
    """
    u = _col(url)
    host = F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?:]*)", 1)
    return F.when(u.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), host)
