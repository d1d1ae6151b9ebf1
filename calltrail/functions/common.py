"""Shared column expression helpers."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat_ws,
    explode,
    lit,
    nullif,
    octet_length,
    sha2,
    transform,
    try_element_at,
    unhex,
)

ColumnOrName = Column | str

# Unicode character classes for Java regexes, where \w and \s match only ASCII.
WORD_CHARACTER = r"[\p{L}\p{N}_]"
WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null so that aggregates ignore it."""
    return nullif(text, lit(""))


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line contains only spaces, tabs and carriage returns."""
    return btrim(line, lit(" \t\r")) == ""


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def last_element(values: Column) -> Column:
    """Return the last element of an array, or null if it is empty."""
    return try_element_at(values, lit(-1))


def eval_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating an expensive `expr` once even if `func` reuses it."""
    return transform(array(expr), func)[0]


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive filter or join column and block predicate pushdown through it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which is
    then evaluated again. A filter on a generator's output cannot be pushed below the generator.
    """
    return df.withColumn(name, explode(array(expr)))


def fingerprint(*cols: ColumnOrName) -> Column:
    """Hash string columns with SHA-256 to group or compare them without shuffling the full text.

    The lengths are hashed too, so null differs from '' and ('ab', 'c') from ('a', 'bc').
    """
    lengths = [coalesce(octet_length(col), lit(-1)).cast("string") for col in cols]
    return unhex(sha2(concat_ws("|", *lengths, *cols), 256))
