"""Encode sequence numbers as strings whose lexicographic order matches their numeric order.

The source store's sequence numbers have up to 40 digits, beyond Spark's numeric precision.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lpad, regexp_replace, substr, when

from calltrail.functions.common import ColumnOrName, as_column

SEQUENCE_DIGITS = 40

_MIN_LONG = -(1 << 63)


def pad_sequence(seq: ColumnOrName) -> Column:
    """Zero-pad a 64-bit integer or a string of digits. Negative values sort first."""
    digits = as_column(seq).cast("string")
    offset_from_min = lpad(digits.cast("bigint") - _MIN_LONG, SEQUENCE_DIGITS - 1, "0")
    negative = when(digits.startswith("-"), concat(lit("-"), offset_from_min))
    return negative.otherwise(lpad(digits, SEQUENCE_DIGITS, "0"))


def unpad_sequence(padded: ColumnOrName) -> Column:
    """Convert a padded sequence number back to a plain decimal string."""
    offset_from_min = substr(padded, lit(2)).cast("bigint")
    negative = when(
        as_column(padded).startswith("-"), (offset_from_min + _MIN_LONG).cast("string")
    )
    return negative.otherwise(regexp_replace(padded, r"\A0+(?=.)", ""))
