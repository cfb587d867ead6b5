"""Lenient coercion of text payload values to typed columns.

Invalid input becomes null through the ``try_*`` family, so the functions are
safe under ANSI mode.  Missing values, JSON nulls and invalid text stay apart
only where the caller keeps the raw column beside the typed one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens read as booleans, compared trimmed and in lower case.
TRUE_TOKENS = ("true", "t", "yes", "y", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "0")

# Plain decimal numbers: optional sign, digits with an optional fraction, and
# an optional exponent.  Words such as NaN or Infinity are not numbers here.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Standard base64: groups of four from A-Z a-z 0-9 + /, '=' padding at the end.
_BASE64_TEXT = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
_HEX_TEXT = r"^([0-9A-Fa-f]{2})*$"

# Date layouts tried in order by ``to_date_any``.
DATE_LAYOUTS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MM-yyyy", "yyyy/MM/dd")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.trim(_col(c)).rlike(_DECIMAL_TEXT)


def to_double(c) -> Column:
    """Decimal text to double; anything else (words, blanks, junk) is null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def to_long(c) -> Column:
    """Numeric text to a long, truncating a fraction: '3.7' gives 3."""
    text = F.trim(_col(c))
    return F.when(
        text.rlike(_DECIMAL_TEXT), text.try_cast("decimal(38,10)").try_cast("long")
    )


def to_bool(c, default: bool | None = True) -> Column:
    """Boolean tokens in any case; blank text is false, other text gives ``default``.

    ``default=None`` turns unknown text into null instead.
    """
    text = F.lower(F.trim(_col(c)))
    other = F.lit(default) if default is not None else F.lit(None).cast("boolean")
    return (
        F.when(text.isin(*TRUE_TOKENS), F.lit(True))
        .when(text.isin(*FALSE_TOKENS) | ((text == "") & other.isNotNull()), F.lit(False))
        .when(text.isNotNull(), other)
    )


def utc_instant(c) -> Column:
    """ISO 8601 text with 'Z' or an offset, or 'yyyy-MM-dd HH:mm:ss' (UTC).

    Requires the session time zone to be UTC, which ``use_utc`` pins.  Text
    that is not a full date and time gives null.
    """
    text = F.trim(_col(c))
    full = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}")
    return F.when(full, text.try_cast("timestamp"))


def epoch_millis_text(c) -> Column:
    """Digits-only text read as epoch milliseconds (UTC)."""
    text = F.trim(_col(c))
    return F.when(
        text.rlike(r"^-?\d{1,18}$"), F.timestamp_millis(text.try_cast("long"))
    )


def to_timestamp_any(c) -> Column:
    """ISO date or timestamp text (UTC unless an offset is given), or epoch ms."""
    text = F.trim(_col(c))
    date_only = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.coalesce(
        utc_instant(text),
        F.when(date_only, text.try_cast("date").cast("timestamp")),
        epoch_millis_text(text),
    )


def to_timestamp_seconds(c) -> Column:
    """ISO text, a date with dashes or slashes and a time, or epoch seconds with a fraction."""
    text = F.regexp_replace(F.trim(_col(c)), r"^(\d{4})/(\d{2})/(\d{2})(?=[T ])", "$1-$2-$3")
    epoch = F.when(
        text.rlike(r"^-?\d+(\.\d+)?$"),
        F.timestamp_micros((text.try_cast("decimal(38,6)") * 1_000_000).cast("long")),
    )
    return F.coalesce(utc_instant(text), epoch)


def to_date_any(c) -> Column:
    """Dates in the layouts of ``DATE_LAYOUTS`` tried in order, then ISO text."""
    text = F.trim(_col(c))
    tries = [F.try_to_timestamp(text, F.lit(fmt)).cast("date") for fmt in DATE_LAYOUTS]
    return F.coalesce(*tries, utc_instant(text).cast("date"))


def to_bytes(c) -> Column:
    """Standard base64 first, then an even run of hex digits, else UTF-8 bytes."""
    text = _col(c)
    return (
        F.when(text.isNull(), F.lit(None).cast("binary"))
        .when(text.rlike(_BASE64_TEXT), F.unbase64(text))
        .when(text.rlike(_HEX_TEXT), F.unhex(text))
        .otherwise(F.encode(text, "UTF-8"))
    )


def blank_to_null(c) -> Column:
    """Empty or white-space text becomes null; other text is trimmed."""
    text = F.trim(_col(c))
    return F.when(text != "", text)
