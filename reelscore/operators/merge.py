"""Upserting a batch of changes into a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when


def upsert(
    target: DataFrame, changes: DataFrame, key: str, action_col: str | None = None
) -> DataFrame:
    """Insert or update rows by a key that is unique on both sides; the result has the columns of ``target``.

    Columns in ``changes`` overwrite the target values entirely, even with null. Other columns keep their
    values and are null in inserted rows. If ``action_col`` is given, an extra column of that name records
    whether each row was ``inserted``, ``updated`` or ``kept``.
    """
    update_cols = [name for name in changes.columns if name != key]
    incoming = changes.select(key, struct(*update_cols).alias("_new"))
    merged = target.withColumn("_old", lit(True)).join(incoming, key, "full_outer")
    has_change = isnotnull("_new")
    merged_values = {
        name: when(has_change, col(f"_new.{name}")).otherwise(col(name))
        for name in update_cols
    }
    action = (
        when(~has_change, "kept").when(col("_old"), "updated").otherwise("inserted")
    )
    return merged.withColumns(merged_values).select(
        *target.columns, *([action.alias(action_col)] if action_col else [])
    )
