"""Strict parsing of the provider's ISO-8601 timestamp texts.

The provider writes instants such as ``2024-03-01T10:00:00.123Z`` but also
``+00:00`` offsets, local times with an offset, and junk (``N/A``, empty
text, impossible dates, epoch digits, slashes).  A text is accepted when it
reads ``YYYY-MM-DD``, ``T`` or a space, ``hh:mm:ss``, an optional fraction and
an optional ``Z`` or ``+hh:mm`` / ``-hh:mm`` offset, with valid calendar
values.  Offsets are honoured; a text without one is taken as UTC, so the
result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Snapshot files are named by their UTC fetch time.
SNAPSHOT_NAME_PATTERN = (
    r"^crypto_market_data_raw_([0-9]{4}-[0-9]{2}-[0-9]{2})_"
    r"([0-9]{2})-([0-9]{2})-([0-9]{2})\.json\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: str | Column) -> Column:
    """Timestamp of an accepted ISO text; NULL for NULL or rejected text.

    The grammar is checked with a regular expression; calendar validity
    (month 13, February 30, hour 25, ...) is left to Spark's own cast, which
    yields NULL for impossible values under ``try_cast``.
    """
    t = _col(text)
    with_zone = F.when(t.rlike(_ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), with_zone.try_cast("timestamp"))


def date_from_text(text: str | Column) -> Column:
    """Calendar date as written in the first ten characters of an accepted text.

    A local time such as ``2024-01-01T23:30:00-05:00`` keeps its written date
    (2024-01-01), not the UTC date of the instant.
    """
    t = _col(text)
    return F.when(
        parse_timestamp(t).isNotNull(), F.substring(t, 1, 10).try_cast("date")
    )


def unparsable_text(text: str | Column) -> Column:
    """True where a timestamp text is present (empty text included) but rejected."""
    t = _col(text)
    return t.isNotNull() & parse_timestamp(t).isNull()


def fetch_time_from_name(name: str | Column) -> Column:
    """UTC fetch time encoded in a snapshot file name; NULL if the name differs."""
    n = _col(name)
    iso = F.concat(
        F.regexp_extract(n, SNAPSHOT_NAME_PATTERN, 1),
        F.lit("T"),
        F.regexp_extract(n, SNAPSHOT_NAME_PATTERN, 2),
        F.lit(":"),
        F.regexp_extract(n, SNAPSHOT_NAME_PATTERN, 3),
        F.lit(":"),
        F.regexp_extract(n, SNAPSHOT_NAME_PATTERN, 4),
        F.lit("Z"),
    )
    return F.when(n.rlike(SNAPSHOT_NAME_PATTERN), parse_timestamp(iso))


def fetch_date_from_name(name: str | Column) -> Column:
    """UTC fetch date encoded in a snapshot file name; NULL if the name differs."""
    n = _col(name)
    return F.when(
        fetch_time_from_name(n).isNotNull(),
        F.regexp_extract(n, SNAPSHOT_NAME_PATTERN, 1).try_cast("date"),
    )
