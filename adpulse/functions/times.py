"""Request times: text of the form ``yyyy-MM-dd HH:mm:ss`` without a time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WRITTEN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def request_second(text: Column) -> Column:
    """Seconds from the start of 1970 to a request time, NULL unless ``text`` is a
    valid time in exactly that form.  No session setting takes part, so summer
    time never moves or merges request times."""
    days = F.date_diff(F.substring(text, 1, 10).try_cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    hours, minutes, seconds = (F.substring(text, at, 2).try_cast("long") for at in (12, 15, 18))
    return F.when(text.rlike(_WRITTEN), days * 86400 + hours * 3600 + minutes * 60 + seconds)


def request_text(second: Column) -> Column:
    """The request time that :func:`request_second` read."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(second / 86400).cast("int"))
    rest = F.pmod(second, F.lit(86400))
    return F.concat(day.cast("string"), F.format_string(
        " %02d:%02d:%02d", F.floor(rest / 3600), F.floor(F.pmod(rest, F.lit(3600)) / 60), F.pmod(rest, F.lit(60))))
