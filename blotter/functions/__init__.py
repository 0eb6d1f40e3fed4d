"""Column expressions for timestamps, text, numbers, locations and JSON documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])
