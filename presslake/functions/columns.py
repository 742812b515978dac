"""General-purpose column helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, coalesce, lit, nanvl, when
from pyspark.sql.types import StructType

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def fill_null(col: ColumnOrName, default: object) -> Column:
    """Replace nulls in ``col`` with the literal ``default``."""
    return coalesce(col, lit(default))


def total(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return fill_null(F.sum(col), 0)


def increment_counter(counter: ColumnOrName, amount: ColumnOrName) -> Column:
    """Add ``amount`` to ``counter``. A null counter starts from 0; a null amount is a no-op."""
    return coalesce(fill_null(counter, 0) + as_column(amount), counter)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    # Unlike array_compact, array_remove keeps the conditions eligible for codegen.
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names), "")


def with_fields(struct: str, schema: StructType, **values: Column) -> Column:
    """Set fields on a struct column. Unlike ``withField``, this also populates a null struct."""
    return F.struct(
        *[
            as_column(values.get(name, f"{struct}.{name}")).alias(name)
            for name in schema.names
        ]
    )


def nan_to_null(col: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(col, lit(None))
