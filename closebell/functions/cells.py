"""Parse and format raw snapshot text cells. Invalid text parses to null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only number and date formats accepted in a snapshot.
NUMBER_PATTERN = r"\A-?[0-9]{1,15}(?:\.[0-9]+)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_number(cell: Column, precision: int, scale: int) -> Column:
    """Parse a plain decimal number, rounded half away from zero to ``scale`` places."""
    return F.when(
        cell.rlike(NUMBER_PATTERN), cell.try_cast(f"decimal({precision},{scale})")
    )


def parse_count(cell: Column) -> Column:
    """Parse an integer, which spreadsheet tools often format as ``1200.0``."""
    return parse_number(cell, 18, 0).cast("bigint")


def parse_date(cell: Column) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return F.when(cell.rlike(DATE_PATTERN), cell.try_cast("date"))


def format_date(day: Column) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return day.cast("string")


def format_number(value: Column) -> Column:
    """Format a finite double at full precision with no exponent: ``1.5E7`` becomes ``15000000.0``."""
    text = value.cast("string")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    expanded_large = F.overlay(padded, F.lit("."), exponent + 2, 0)
    expanded_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    sign = F.when(value < 0, "-").otherwise("")
    expanded = F.concat(
        sign, F.when(exponent > 0, expanded_large).otherwise(expanded_small)
    )
    has_exponent = (F.abs(value) >= 1e7) | ((F.abs(value) < 1e-3) & (value != 0))
    return F.when(has_exponent, expanded).otherwise(text)


def format_decimal(column_name: str) -> Column:
    """Format a decimal column without an exponent or trailing zeros. Its scale must be positive."""
    return F.expr(
        f"TRIM(TRAILING '.' FROM TRIM(TRAILING '0' FROM TRY_CAST({column_name} AS string)))"
    )
