"""Column expressions for bill fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rotunda.functions.text import any_of, contains_any

# Status codes: introduced, cleared one chamber, cleared both chambers, passed, vetoed, failed.
STATUSES = (1, 2, 3, 4, 5, 6)
UNDECIDED_STATUSES = (1, 2, 3)
PASSED_STATUS = 4

_NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def bill_key(number: Column | str) -> Column:
    """Remove spaces from a bill number, since providers write both ``AB 12`` and ``AB12``."""
    return F.replace(number, F.lit(" "), F.lit(""))


def bill_text() -> Column:
    """Concatenate ``title`` and ``description``, separated by a newline; never null."""
    return F.concat_ws("\n", "title", "description")


def is_on_topic(keywords: Sequence[str]) -> Column:
    """Return whether ``title`` or ``description`` contains a keyword; never null."""
    return contains_any("title", keywords) | contains_any("description", keywords)


def matches_pattern(pattern: str) -> Column:
    """Return whether a Java regular expression matches anywhere in ``title`` or ``description``."""
    return any_of(F.col(name).rlike(pattern) for name in ("title", "description"))


def is_passed() -> Column:
    """Return whether ``status`` indicates that the bill passed; never null."""
    return F.col("status").eqNullSafe(float(PASSED_STATUS))


def status_code(text: Column) -> Column:
    """Parse a status as a decimal number, or return null. A plain cast would also accept ``4d``."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
