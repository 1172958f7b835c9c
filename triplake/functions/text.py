"""Whitespace handling as defined by the event contract."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Unicode whitespace plus the four information separators. Spark's `trim` only removes U+0020.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1C-\x1F]"


def strip(text: str) -> Column:
    """Remove leading and trailing whitespace."""
    # The lookbehind keeps matching linear-time on text with long runs of internal whitespace.
    return expr(
        rf"regexp_replace({text}, r'^{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z', '')"
    )


def is_blank(text: str) -> Column:
    """Check whether the text is empty or only whitespace; null for null input."""
    return expr(rf"{text} RLIKE r'^{_WHITESPACE_PATTERN}*+\z'")
