"""Column expressions for URLs, postcodes and partition paths."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\N{NO-BREAK SPACE}"
# Date format of the raw archive's daily partition paths.
DATED_FOLDER_PATTERN = "'year='yyyy'/month='MM'/day='dd"


def strip_query_and_fragment(url_col: str) -> Column:
    """Remove the query string and fragment from a URL."""
    return F.expr(f"substring_index(substring_index({url_col}, '?', 1), '#', 1)")


def extract_host(url_col: str) -> Column:
    """Extract the lowercase host from a URL that has no scheme."""
    return F.lower(F.substring_index(strip_query_and_fragment(url_col), "/", 1))


def normalize_postcode(postcode_col: str) -> Column:
    """Remove spaces, tabs and non-breaking spaces, and uppercase ASCII letters. Other characters are unchanged."""
    return F.translate(
        postcode_col, string.ascii_lowercase + BLANKS, string.ascii_uppercase
    )


def format_partition_path(day: Column) -> Column:
    """Format a date as a raw archive partition path, such as ``year=2025/month=01/day=02``."""
    return F.date_format(day, DATED_FOLDER_PATTERN)
