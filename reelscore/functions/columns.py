"""Helpers for accepting column names or expressions and for naming temporary columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def unique_temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Generate temporary column names that do not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]
