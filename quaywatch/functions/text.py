"""Text normalisation and formatting."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import array_join, format_string, sort_array, translate, when


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def format_one_decimal(number: Column, null_text: str = "None") -> Column:
    """Format a number to one decimal place, or return `null_text` if it is null."""
    return when(number.isNull(), null_text).otherwise(format_string("%.1f", number))


def format_quoted_list(items: Column) -> Column:
    """Format a non-empty array as a quoted list sorted by code point, e.g. ['a', 'b']."""
    return format_string("['%s']", array_join(sort_array(items), "', '"))
