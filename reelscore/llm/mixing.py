"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

The token budget is split into blocks, and each block is allocated to the source with the highest quotient
target / (2 * blocks so far + 1). Consecutive ranges of that sequence form the output shards, so each shard has
whole-block quotas close to the weights, and rounding errors do not accumulate across shards.

Each source's documents are shuffled with a seed and concatenated into a circular token sequence (a ring). Blocks are
read sequentially from a seeded starting block, so no token is repeated until all have been used.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from reelscore.functions.columns import unique_temp_column_names
from reelscore.llm.columns import constant
from reelscore.llm.shuffling import add_shuffled_offsets
from reelscore.operators.joins import broadcast_if_small, lookup_join
from reelscore.operators.ordered import add_row_number, prefix_scan_by_group
from reelscore.scratch import checkpoint, stage

# Adds ``weight`` to a DataFrame with one row per ``source``. A null or non-positive weight excludes the source.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    The token budget is ``budget_share`` times the total token count, and each source is read at most ``max_epochs``
    times. Blocks have ``block_tokens`` tokens, or fewer if the smallest target would otherwise span fewer than
    ``min_blocks`` blocks and be distorted by rounding.
    """

    weighting: Weighting
    budget_share: float = 1.0
    max_epochs: float = 1.0
    shards: int = 1
    block_tokens: int = 2048
    min_blocks: int = 200
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shards, self.block_tokens, self.min_blocks) < 1
            or min(self.budget_share, self.max_epochs) < 0
        ):
            raise ValueError("counts must be positive, and shares must not be negative")


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get ``default_weight``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        mapped_weight = try_element_at(
            constant(dict(weights), "map<string, double>"), col("source")
        )
        return sources.withColumn(
            "weight", coalesce(mapped_weight, lit(float(default_weight)))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_number(
            sources, [col("source").asc_nulls_last()], "place", start=0
        )
        weight_idx = (col("place") % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", constant(list(weights), "array<double>")[weight_idx]
        ).drop("place")

    return add_weights


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Compute which tokens of each row are sampled, given its token count ``size``. Adds or overwrites these columns:

    - ``size``, and the ``source_size`` and ``target`` of the row's source;
    - ``pieces``: the sampled token ranges, each with its ``shard``, ``first_token`` and number of ``tokens``;
    - ``taken``: the total token count of all pieces.

    A null source is treated like any other source. Null or negative sizes count as 0, and those rows are never
    sampled. Rows with a null or duplicate ID are separate documents. Documents longer than a block span several blocks.
    """
    planned, plan_col = _with_plan(docs, config, size, id_col, source_col)
    output_cols = {
        name: col(plan_col)[name]
        for name in ("size", "source_size", "target", "taken", "pieces")
    }
    return planned.withColumns(output_cols).drop(plan_col)


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Repeat each row as many times as ``plan_mix`` samples it, rounded to the nearest integer. Columns are unchanged.

    Rounding only affects the documents at either end of a source's sampled range. Rows with no tokens are dropped.
    """
    planned, plan_col = _with_plan(docs, config, size, id_col, source_col)
    num_copies = F.round(
        try_divide(col(plan_col)["taken"], col(plan_col)["size"])
    ).cast("int")
    return planned.withColumn(plan_col, explode(array_repeat(lit(0), num_copies))).drop(
        plan_col
    )


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to (``source``, ``size``, ``weight``) rows, redistributing any budget a source cannot supply.

    This is water-filling: sources are exhausted in order of supply per unit of weight. Assuming that exactly the first
    i are exhausted gives a lower bound on the fill level (tokens per unit of weight), which is exact for the true i.
    The maximum over all i is therefore the solution, and no iteration is needed.
    """
    sources = checkpoint(sources.withColumn("supply", col("size") * float(max_epochs)))
    budget = budget_share * (sources.agg(F.sum("size")).first()[0] or 0)
    active = sources.filter("weight > 0").withColumns(
        {"mix": lit(0), "lasts": expr("supply / weight")}
    )
    prefix_sums = prefix_scan_by_group(
        active, ["mix"], ["lasts", "source"], sums=["supply", "weight"]
    )
    levels = try_divide(
        budget - col("supply_before"), col("weight_total") - col("weight_before")
    )
    level = prefix_sums.agg(F.max(levels)).first()[0] or 0.0
    return sources.withColumn(
        "target", least("supply", greatest("weight", lit(0.0)) * level)
    ).drop("supply")


def allocate_shard_quotas(
    targets: DataFrame, num_blocks: int, num_shards: int
) -> DataFrame:
    """Apportion ``num_blocks`` among sources with a positive ``target``, breaking ties by lowest ``source``.

    Returns each source's ``quota`` per ``shard`` and its cumulative ``blocks_so_far``, including that shard.
    With n sources, Sainte-Lague is equivalent to rounding the proportional shares of some total within n / 2 of the
    true total. That bound fixes all but a few blocks per source, so only the remaining quotients need to be ranked.
    """
    active = targets.filter("target > 0").select("source", "target")
    num_sources, total_target = active.agg(count("*"), F.sum("target")).first()

    def floor_share(total_blocks: Column) -> Column:
        return floor(col("target") / lit(total_target).cast("double") * total_blocks)

    by_shard = active.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    by_shard = by_shard.withColumn(
        "house", expr(f"{num_blocks}L * (shard + 1) DIV {num_shards}")
    )
    by_shard = by_shard.withColumn(
        "certain", greatest(floor_share(col("house") - num_sources / 2), lit(0))
    )
    candidates = by_shard.withColumn(
        "held",
        explode(sequence("certain", floor_share(col("house") + num_sources / 2) + 1)),
    )
    candidates = candidates.selectExpr(
        "source",
        "shard",
        "house",
        "-target / (2 * held + 1) AS negated_quotient",
        "if(held = certain, certain, 0) AS settled",
        "1 AS claims",
    )
    ranked = prefix_scan_by_group(
        candidates,
        ["shard"],
        ["negated_quotient", "source"],
        sums=["settled", "claims"],
    )
    allocated = expr("sum(settled) + count_if(claims_before < house - settled_total)")
    cumulative = ranked.groupBy("source", "shard").agg(allocated.alias("blocks_so_far"))
    previous = lag("blocks_so_far", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return cumulative.withColumn("quota", col("blocks_so_far") - previous)


def _with_plan(
    docs: DataFrame, config: MixConfig, size: Column, id_col: str, source_col: str
) -> tuple[DataFrame, str]:
    """Add a struct column holding the ``plan_mix`` fields, and return the DataFrame and that column's name."""
    join_key, tokens, offset, ring, plan = unique_temp_column_names(
        docs, "source", "tokens", "offset", "ring", "plan"
    )
    # Wrap the source in a struct to make the join null-safe.
    source_key = struct(col(source_col).alias("source"))
    sized = stage(
        docs.withColumn(tokens, greatest(size.cast("bigint"), lit(0)))
    ).withColumn(join_key, source_key)

    sources = checkpoint(
        sized.groupBy(col(join_key)["source"].alias("source")).agg(
            F.sum(tokens).alias("size")
        )
    )
    rings = broadcast_if_small(
        _build_source_rings(sources, config).toDF(join_key, ring)
    )
    with_offsets = add_shuffled_offsets(
        sized, join_key, [id_col, tokens], col(tokens), offset, config.seed
    )
    joined = lookup_join(with_offsets, rings, join_key)

    pieces = _shard_overlaps(
        col(offset), col(tokens), col(ring), ceil(config.max_epochs)
    )
    plan_struct = struct(
        col(tokens).alias("size"),
        col(ring)["size"].alias("source_size"),
        col(ring)["target"].alias("target"),
        aggregate(
            plan, lit(0).cast("bigint"), lambda acc, piece: acc + piece["tokens"]
        ).alias("taken"),
        col(plan).alias("pieces"),
    )
    return (
        joined.withColumn(plan, pieces)
        .withColumn(plan, plan_struct)
        .drop(join_key, tokens, offset, ring),
        plan,
    )


def _build_source_rings(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, target, starting offset and per-shard token ranges relative to that offset."""
    targets = compute_source_targets(
        config.weighting(sources), config.budget_share, config.max_epochs
    )
    total_target, min_target = (
        targets.filter("target > 0").agg(F.sum("target"), F.min("target")).first()
    )
    block_size = max(
        1, min(config.block_tokens, int((min_target or 0) // config.min_blocks))
    )
    quotas = allocate_shard_quotas(
        targets, round((total_target or 0) / block_size), config.shards
    ).filter("quota > 0")

    block_ranges = expr(
        "sort_array(collect_list(struct(shard, blocks_so_far - quota AS first, quota)))"
    )
    by_source = quotas.groupBy(struct("source").alias("key")).agg(
        block_ranges.alias("blocks")
    )
    # Truncate the last block if needed, so that rounding up never reads a source more than max_epochs times.
    max_tokens = f"floor(size * {float(config.max_epochs)}D)"
    range_sql = f"struct(b.shard, b.first * {block_size} AS start, least((b.first + b.quota) * {block_size}, {max_tokens}) AS stop)"
    ring = struct(
        "size",
        "target",
        expr(
            f"pmod(xxhash64({config.seed}, source), greatest(size DIV {block_size}, 1)) * {block_size}"
        ).alias("origin"),
        expr(f"coalesce(transform(blocks, b -> {range_sql}), array())").alias(
            "stretches"
        ),
    )
    return (
        targets.withColumn("key", struct("source"))
        .join(by_source, "key", "left")
        .select("key", ring)
    )


def _shard_overlaps(
    offset: Column, tokens: Column, ring: Column, epochs: int
) -> Column:
    """Return the overlaps between the document and each shard's token range, across all epochs."""

    def pieces_for_epoch(epoch: Column) -> Column:
        start = offset - ring["origin"] + epoch * ring["size"]

        def overlap(shard_range: Column) -> Column:
            return least(shard_range["stop"], start + tokens) - greatest(
                shard_range["start"], start
            )

        def to_piece(shard_range: Column) -> Column:
            first_token = greatest(shard_range["start"] - start, lit(0)).alias(
                "first_token"
            )
            return struct(
                shard_range["shard"].alias("shard"),
                first_token,
                overlap(shard_range).alias("tokens"),
            )

        return transform(
            F.filter(ring["stretches"], lambda shard_range: overlap(shard_range) > 0),
            to_piece,
        )

    return flatten(transform(sequence(lit(0), lit(epochs)), pieces_for_epoch))
