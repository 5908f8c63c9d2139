"""Column expressions that clean source values. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
_HAS_ZONE = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(c: str | Column) -> Column:
    """Remove leading and trailing ASCII spaces (tabs and newlines stay)."""
    return F.trim(col(c))


def fold_lower(c: str | Column) -> Column:
    return F.lower(F.trim(col(c)))


def fold_upper(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def normalize_phone(c: str | Column) -> Column:
    """Drop every '-' and ' '; leading zeros stay because the value stays text."""
    return F.translate(col(c), "- ", "")


def parse_number(c: str | Column) -> Column:
    """Plain decimal text to double; anything else (NaN, 'n/a', exponents) is null."""
    text = col(c)
    return F.when(text.rlike(_NUMBER), text.cast("double"))


def parse_money(c: str | Column, strip_quotes: bool = False) -> Column:
    """A fare or amount: trimmed, optional surrounding quotes, one leading '$'."""
    text = F.trim(col(c))
    if strip_quotes:
        text = F.regexp_replace(text, r'^"(.*)"$', "$1")
    text = F.regexp_replace(text, r"^\$", "")
    return parse_number(text)


def parse_mixed_date(c: str | Column) -> Column:
    """ISO ``YYYY-MM-DD`` or US ``MM/DD/YYYY``; impossible dates are null."""
    text = F.trim(col(c))
    return (F.when(text.rlike(_ISO_DATE), F.call_function("try_to_date", text, F.lit("yyyy-MM-dd")))
            .when(text.rlike(_US_DATE), F.call_function("try_to_date", text, F.lit("MM/dd/yyyy"))))


def parse_utc_timestamp(c: str | Column) -> Column:
    """Date, 'T' or space, time, optional fraction and offset; no offset means UTC."""
    text = F.trim(col(c))
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_DATETIME), F.try_to_timestamp(zoned))


def decode_yn(c: str | Column) -> Column:
    """'Y' is true, 'N' is false (exact case, after trimming); all else is null."""
    text = F.trim(col(c))
    return F.when(text == "Y", F.lit(True)).when(text == "N", F.lit(False))


def blank_to_null(c: str | Column) -> Column:
    text = col(c)
    return F.when(F.trim(text) != "", text)


def is_blank(c: str | Column) -> Column:
    return col(c).isNull() | (F.trim(col(c)) == "")


def cast_long_text(c: str | Column) -> Column:
    """Integer text (an optional '.0' suffix allowed) to bigint, else null."""
    text = F.regexp_replace(F.trim(col(c)), r"\.0+$", "")
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
