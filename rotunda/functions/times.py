"""Date and ``timestamp_ntz`` expressions. Results are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def calendar_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; return null for anything else."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def iso_timestamp(moment: Column) -> Column:
    """Format a timestamp as ISO 8601, with six fractional digits unless microseconds are zero."""
    formatted = F.replace(moment.cast("string"), F.lit(" "), F.lit("T"))
    dot_pos = F.instr(formatted, ".")
    return F.when(dot_pos > 0, F.rpad(formatted, dot_pos + 6, "0")).otherwise(formatted)


def truncate_to_hour(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return truncate_to_minute(moment) - F.make_dt_interval(mins=F.minute(moment))


def truncate_to_minute(moment: Column) -> Column:
    """Truncate a timestamp to the minute. Avoids ``date_trunc``, which uses the session time zone."""
    return moment - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), moment))


def utc_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. A naive datetime is assumed to be in UTC."""
    if moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast("timestamp_ntz")
