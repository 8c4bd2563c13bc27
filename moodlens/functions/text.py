"""Column expressions shared by every report: text, tone, time, scope, host.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import sys
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlens import config

# The six fields of the search text, in order.
SEARCH_FIELDS = ("themes", "persons", "organizations", "names", "extras", "url")

# Field flags of the per-field match, in the order their names are reported.
FIELD_FLAGS = (
    ("themes", "in_themes", "themes"),
    ("organizations", "in_orgs", "orgs"),
    ("names", "in_names", "names"),
    ("persons", "in_persons", "persons"),
    ("extras", "in_extras", "extras"),
    ("url", "in_url", "url"),
)

STAMP_FORMAT = "yyyyMMddHHmmss"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_HOST = r"^(?:[^:/?#]*://)?([^/?#:]*)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(c: str | Column) -> Column:
    """Lower-case by Unicode rules after turning the dotted capital I into a plain i.

    Java lower-cases ``İ`` to ``i`` plus a combining dot, which no pattern expects.
    """
    return F.lower(F.replace(col(c), F.lit("İ"), F.lit("i")))


def search_text(fields=SEARCH_FIELDS) -> Column:
    """The six fields joined by single spaces, NULL as empty, then lower-cased.

    Every field is coalesced first, so there are always five separators and a
    pattern can never match across a missing field.
    """
    return lower_text(F.concat_ws(" ", *[F.coalesce(F.col(f), F.lit("")) for f in fields]))


def tone(raw: str | Column = "tone_raw") -> Column:
    """The text before the first comma read as a finite double, else NULL."""
    head = F.substring_index(col(raw), ",", 1)
    value = F.when(head.rlike(_DECIMAL), head.try_cast("double"))
    return F.when(F.abs(value) <= F.lit(sys.float_info.max), value)


def tone_kept(t: str | Column = "tone", limit: float = config.TONE_LIMIT) -> Column:
    """True when the tone is present and within the limit, both ends included."""
    return F.coalesce(col(t).between(-limit, limit), F.lit(False))


def stamp(record_id: str | Column = "record_id") -> Column:
    """The 14-character record time prefix, compared as text."""
    return F.substring(col(record_id), 1, 14)


def record_time(record_id: str | Column = "record_id") -> Column:
    """Record time from the id prefix, as a UTC timestamp; NULL if invalid."""
    s = stamp(record_id)
    return F.when(s.rlike("^[0-9]{14}$"), F.try_to_timestamp(s, F.lit(STAMP_FORMAT)))


def scope(source: str | Column = "source", home_suffix: str = config.HOME_SUFFIX) -> Column:
    """'TR' for names ending with the home suffix (case-sensitive), 'G20' for other names, NULL otherwise."""
    s = col(source)
    return F.when(s.endswith(home_suffix), F.lit(config.HOME_SCOPE)).when(
        s.isNotNull(), F.lit(config.FOREIGN_SCOPE)
    )


def is_home(source: str | Column = "source", home_suffix: str = config.HOME_SUFFIX) -> Column:
    return F.coalesce(col(source).endswith(home_suffix), F.lit(False))


def host(url: str | Column = "url") -> Column:
    """Lower-cased host: after an optional ``scheme://``, up to ``/ ? # :``."""
    return F.regexp_extract(lower_text(url), _HOST, 1)


def to_timestamp(value) -> datetime:
    """A naive UTC datetime from a datetime, a date or an ISO text."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "year") and not isinstance(value, str):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value)).replace(tzinfo=None)


def window_bounds(as_of, hours: int = config.WINDOW_HOURS):
    """(start, end) datetimes of the closed window ending at as_of, in whole seconds."""
    end = to_timestamp(as_of).replace(microsecond=0)
    return end - timedelta(hours=hours), end


def stamp_of(ts: datetime) -> str:
    return ts.strftime("%Y%m%d%H%M%S")
