"""Column expressions that turn a raw log line into typed fields.

A well-formed line looks like ``HH:mm:ss.SSS [thread] LEVEL logger - message``.
The classic reports read it positionally: the line is split at every single
space (empty tokens between adjacent spaces are kept), token 0 is the time,
token 2 the level and the *last* token the message.  A multi-word message
therefore contributes only its last word, and a line ending in ``- `` has the
message ``-``.  Trailing spaces are ignored; nothing else is trimmed.

Every function here returns a :class:`~pyspark.sql.Column` built from Spark
built-ins only, so parsing stays inside whole-stage code generation and the
optimizer can prune and push it like any other expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid time of day: hour 00-23, minute and second 00-59, exactly three
# fraction digits.  ``\z`` (not ``$``) so a trailing line break never passes.
TIME_OF_DAY_REGEX = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"

# The file name carries the day a rolled log file belongs to:
# ``/srv/logs/<host>/app.<yyyy-MM-dd>.<rotation>.log``.
FILE_DATE_REGEX = r"app\.([0-9]{4}-[0-9]{2}-[0-9]{2})"

MS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(value: str | Column = "value") -> Column:
    """The line without trailing U+0020 spaces (a carriage return stays)."""
    return F.rtrim(_col(value))


def time_text(value: str | Column = "value") -> Column:
    """Token 0: everything before the first space."""
    return F.substring_index(trimmed(value), " ", 1)


def level(value: str | Column = "value") -> Column:
    """Token 2, or NULL when the line has fewer than three tokens.

    ``split`` with a limit of 4 never materialises more than four tokens, and
    ``get`` returns NULL instead of failing on a short array.
    """
    return F.get(F.split(trimmed(value), " ", 4), 2)


def message(value: str | Column = "value") -> Column:
    """The last token: everything after the last space."""
    return F.substring_index(trimmed(value), " ", -1)


def is_time_of_day(text: str | Column) -> Column:
    """True when ``text`` is exactly ``HH:mm:ss.SSS`` and a real time of day."""
    t = _col(text)
    return F.coalesce(t.rlike(TIME_OF_DAY_REGEX), F.lit(False))


def time_ms(text: str | Column) -> Column:
    """Milliseconds since midnight of a ``HH:mm:ss.SSS`` text, NULL if invalid."""
    t = _col(text)

    def part(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).try_cast("long")

    ms = part(1, 2) * 3_600_000 + part(4, 2) * 60_000 + part(7, 2) * 1_000 + part(10, 3)
    return F.when(is_time_of_day(t), ms)


def second_bucket(text: str | Column) -> Column:
    """The one-second interval ``HH:mm:ss``: the time cut at its first dot."""
    return F.substring_index(_col(text), ".", 1)


def code_point_length(text: str | Column) -> Column:
    """Length in Unicode code points (an emoji counts one)."""
    return F.length(_col(text)).cast("long")


def ms_to_clock(ms: str | Column) -> Column:
    """Render milliseconds since midnight as ``HH:mm:ss``."""
    m = _col(ms)
    return F.format_string(
        "%02d:%02d:%02d",
        (m / 3_600_000).cast("int"),
        ((m % 3_600_000) / 60_000).cast("int"),
        ((m % 60_000) / 1_000).cast("int"),
    )


def ms_to_time_text(ms: str | Column) -> Column:
    """Render milliseconds since midnight as ``HH:mm:ss.SSS``."""
    return F.concat(ms_to_clock(ms), F.format_string(".%03d", (_col(ms) % 1_000).cast("int")))


def file_date(file_path: str | Column = "file_path") -> Column:
    """The ``yyyy-MM-dd`` day after ``app.`` in a file path, as a DATE."""
    raw = F.regexp_extract(_col(file_path), FILE_DATE_REGEX, 1)
    return F.when(raw != "", raw.try_cast("date"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_timestamp(day: str | Column, ms_of_day: str | Column) -> Column:
    """Midnight UTC of ``day`` plus ``ms_of_day`` milliseconds, as a TIMESTAMP."""
    micros = F.unix_date(_col(day)).cast("long") * MICROS_PER_DAY + _col(ms_of_day).cast("long") * 1000
    return F.timestamp_micros(micros)
