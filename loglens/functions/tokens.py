"""Space tokenising with the splitting rules the log reports rely on.

A line is split at every single space.  Empty tokens before a leading space
or between two spaces count; trailing empty tokens are dropped, so:

* ``''``      -> ``['']``       (one empty token)
* ``'   '``   -> ``[]``         (no token)
* ``'a b '``  -> ``['a', 'b']``
* ``' a'``    -> ``['', 'a']``
* ``'a  b'``  -> ``['a', '', 'b']``

Tabs and other white space do not split.  Spark's ``rtrim`` removes only
U+0020, so ``split(rtrim(value), ' ')`` gives these tokens except for
all-space lines, which are special-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _all_space(value: Column) -> Column:
    return (value != F.lit("")) & (F.rtrim(value) == F.lit(""))


def token_array(value: Column | str, leading: int | None = None) -> Column:
    """ARRAY<STRING> of the tokens of ``value``; NULL for a NULL value.

    With ``leading`` only the first ``leading`` tokens are split out exactly
    (one more element holds the rest of the line), which spares parsers
    that read the first fields from splitting long user-agent tails.
    """
    v = _col(value)
    split = F.split(F.rtrim(v), " ", leading + 1) if leading else F.split(F.rtrim(v), " ")
    return F.when(_all_space(v), F.array().cast("array<string>")).otherwise(split)


def token_count(value: Column | str) -> Column:
    """Number of tokens of ``value`` without building the array: spaces before the trailing run, plus one.

    Counting is cheaper than splitting, so length filters use this and only
    the rows that pass are split.
    """
    v = _col(value)
    trimmed = F.rtrim(v)
    spaces = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit("")))
    return F.when(_all_space(v), F.lit(0)).otherwise(spaces + F.lit(1)).cast("int")


def token_at(tokens: Column | str, index: int) -> Column:
    """Token ``index`` (0-based), NULL when the line is shorter; never raises under ANSI mode."""
    return F.get(_col(tokens), F.lit(index))
