"""Parsing and formatting of event times, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants as producers write them: a 'T' separator, optional
# fraction, and an explicit zone (Z or +hh:mm).
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
ISO_INSTANT_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
ISO_DATE_REGEX = r"^\d{4}-\d{2}-\d{2}$"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with an offset or Z to a timestamp; anything else is null."""
    return F.when(
        text.rlike(ISO_INSTANT_REGEX),
        F.try_to_timestamp(text, F.lit(ISO_INSTANT_PATTERN)),
    )


def parse_iso_date(text: Column) -> Column:
    """yyyy-MM-dd text to a date; other shapes and impossible dates are null."""
    return F.when(text.rlike(ISO_DATE_REGEX), text.try_cast("date"))


def iso_utc_text(ts: Column) -> Column:
    """Timestamp to ISO-8601 UTC text with '+00:00'.

    Six fraction digits are written only when the fraction is non-zero, the
    way Python's ``datetime.isoformat`` does.
    """
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) - F.unix_seconds(ts) * F.lit(1_000_000)
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(whole, fraction, F.lit("+00:00")))


def month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp or date."""
    return F.trunc(F.to_date(ts), "month")
