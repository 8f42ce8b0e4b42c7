"""Top-k selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct, to_json, xxhash64

from reelscore.functions.columns import ColumnLike

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 1024


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    No task receives a whole group: Spark limits each group to ``k`` rows per input partition before
    the shuffle (a partial ``WindowGroupLimit``). If ``k`` is too large for that optimisation, the group
    is salted and each salt bucket is limited first. With no ``keys``, all rows form one group.
    """
    if k < 1:
        raise ValueError(f"the number of rows per group must be positive, got {k}")

    def take_top_k(candidates: DataFrame, *salt: ColumnLike) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            f"{rank_col} <= {k:d}"
        )

    if not keys:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = take_top_k(
            df, pmod(xxhash64(to_json(struct(*df.columns))), lit(_NUM_SALTS))
        ).drop(rank_col)
    return take_top_k(df)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row of each group by ``order_by``, as a deterministic alternative to ``dropDuplicates``."""
    return top_k_per_group(df, keys, order_by, 1, "_position").drop("_position")
