"""Strict numeric parsing of string fields.

A plain cast would also accept `1e3`, `+7`, `NaN` or `4.5d`, which indicate corrupt data in a
ratings file. The 18-digit limit guarantees that values fit in a bigint.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *-?[0-9]{1,18} *\z"
DECIMAL_PATTERN = r"\A *-?[0-9]{1,18}(\.[0-9]+)? *\z"


def parse_integer(field: Column) -> Column:
    """Parse an optional minus sign and up to 18 digits as a bigint; anything else is null."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """Parse an integer with an optional fractional part as a double; anything else is null."""
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
