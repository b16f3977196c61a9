"""Argument handling shared by the column functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str | int | float

UNKNOWN_CATEGORY = "unknown"


def as_column(value: ColumnLike) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def label_to_category(label: ColumnLike) -> Column:
    """Cast a label to string, mapping null to ``UNKNOWN_CATEGORY`` so that categories add up to the total."""
    return F.coalesce(as_column(label).cast("string"), F.lit(UNKNOWN_CATEGORY))


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns in a ``select``, evaluating it only once.

    Predicate pushdown inlines an ordinary expression into every filter on its result, but stops at a generator.
    """
    return F.inline(F.array(struct))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used repeatedly or inside nested lambdas."""
    return F.transform(F.array(value), body)[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct from named columns."""
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def to_little_endian(number: Column, size: int) -> Column:
    """Encode a non-negative integer as ``size`` little-endian bytes."""
    hex_digits = F.lpad(F.hex(number), 2 * size, "0")
    return F.unhex(
        F.concat(
            *(
                F.substring(hex_digits, position, 2)
                for position in range(2 * size - 1, 0, -2)
            )
        )
    )
