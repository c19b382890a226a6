"""Parse dates from strings. All expressions are independent of the session time zone.

Valid dates fall in the years 1 to 9999. A table with one row per day or month therefore has a
bounded size regardless of the number of transactions; several jobs rely on that bound.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
UNKNOWN_LABEL = "unknown"


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(rf"^{DATE_PATTERN}\z"), text.try_cast("date"))


def date_or_unknown(col_name: str) -> Column:
    """Return the column's string value if it is a valid date, else ``unknown``."""
    return F.when(parse_iso_date(col_name).isNotNull(), F.col(col_name)).otherwise(
        UNKNOWN_LABEL
    )


def month_or_unknown(col_name: str) -> Column:
    """Return ``yyyy-MM`` if the column's string value is a valid date, else ``unknown``."""
    return F.when(
        parse_iso_date(col_name).isNotNull(), F.substring(col_name, 1, 7)
    ).otherwise(UNKNOWN_LABEL)


def format_month(column: Column | str) -> Column:
    """Format a date or a timestamp without time zone as ``yyyy-MM``."""
    return F.substring(F.to_date(column).cast("string"), 1, 7)
