"""Dates and times that profiles hold as text, read in a few fixed forms.

Text in another form, or naming a day or time that does not exist, is null and
never an error. Times are UTC whatever the session's zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
LAST_MILLISECOND = 253402300799999  # of the year 9999


def _whole(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def read_date(column: Column | str) -> Column:
    """YYYY-MM-DD or DD/MM/YYYY as a date; spaces around it do not matter."""
    text = F.trim(column)
    turned = F.regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return F.when(_whole(turned, _DAY), turned.try_cast("date"))


def read_time(column: Column | str) -> Column:
    """YYYY-MM-DD HH:MM:SS, YYYY-MM-DDTHH:MM:SSZ or milliseconds since 1970 as a timestamp; spaces around it do not matter."""
    text = F.trim(column)
    millis = F.when(_whole(text, "[0-9]+"), text.try_cast("bigint"))
    clock = F.when(_whole(text, f"{_DAY} {_CLOCK}|{_DAY}T{_CLOCK}Z"), F.concat(F.rtrim(text, F.lit("Z")), F.lit("Z")))
    return F.coalesce(clock.try_cast("timestamp"), F.timestamp_millis(F.when(millis <= LAST_MILLISECOND, millis)))
