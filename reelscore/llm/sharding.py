"""Sharding by weighted hashing over a tree of regions, racks and shards (after Weil et al., "CRUSH", SC 2006).

Each key is routed from the root to a leaf. At each level, every child draws an exponential arrival time from a hash
of the key and the child's name, with its weight as the rate, and the earliest child is selected. Draws are
independent of siblings, so a weight change only moves keys into, out of or within the subtrees whose weights changed.

A shard can be *vacant*: it counts towards its ancestors' weights but receives no keys. If a subtree's earliest shard
is vacant, the subtree is delayed until its first occupied shard arrives. Exponential draws are memoryless, so
occupied shards still fill in proportion to their weights, and occupying a vacant shard only moves keys into it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    expr,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from reelscore.functions.columns import ColumnLike, as_column
from reelscore.llm.columns import constant, let
from reelscore.llm.shuffling import add_shuffled_offsets

LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    vacant: bool = False


def uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks in order and padding the last region with vacant shards.

    With this padding, adding a shard only moves keys into the new shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            number,
            f"region-{number // shards_per_region}",
            f"rack-{number // shards_per_rack}",
            vacant=number >= num_shards,
        )
        for number in range(ceil(num_shards / shards_per_region) * shards_per_region)
    ]


def shard_for_key(key: ColumnLike, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for a key. Keys are hashed as strings, and null is treated as a regular key."""
    if all(shard.vacant for shard in layout) or not all(
        0 < shard.weight < inf for shard in layout
    ):
        raise ValueError("a layout needs an occupied shard, and positive weights")
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be distinct")

    fields = "name: string, number: int, weight: double, has_vacancy: boolean"
    schema = f"array<struct<{fields}>>"
    for _ in LEVELS[1:]:
        schema = f"array<struct<{fields}, children: {schema}>>"
    regions = constant(_build_subtrees(layout, LEVELS, ""), schema)
    key_hash = xxhash64(lit(seed), as_column(key).cast("string"))
    return let(
        key_hash, lambda hash_value: _select_shard(hash_value, regions, len(LEVELS) - 1)
    )


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    tiebreak: Sequence[ColumnLike] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based position in a seeded shuffle of its shard.

    Rows with the same key, including null, go to the same shard; ``tiebreak`` spreads them across slots and tasks.
    Duplicate rows get consecutive slots. No rows are filtered out, and existing columns with these names are replaced.
    """
    sharded = df.withColumn("shard", shard_for_key(key, layout, seed))
    return add_shuffled_offsets(
        sharded, "shard", [key, *tiebreak], lit(1), "slot", seed
    )


def write_shards(sharded: DataFrame, path: str, rows_per_part: int = 100_000) -> None:
    """Write the output of ``assign_shards`` as Parquet, with one file per ``shard=<number>/part=<number>`` partition.

    Part n holds the shard's slots in order, starting at ``n * rows_per_part``. This lets multiple tasks write one
    shard and lets a loader resume at any slot. Replaces any existing ``part`` column. Fails if ``path`` exists.
    """
    if rows_per_part < 1:
        raise ValueError("rows_per_part must be positive")
    partitioned = sharded.withColumn(
        "part", expr(f"slot DIV {rows_per_part:d}")
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], parent_path: str
) -> list[dict]:
    shards_by_node: dict[str, list[Shard]] = {}
    for shard in shards:
        shards_by_node.setdefault(
            f"{parent_path}/{getattr(shard, levels[0])}", []
        ).append(shard)
    return [
        {
            "name": name,
            "weight": sum(shard.weight for shard in leaves),
            "has_vacancy": any(shard.vacant for shard in leaves),
            **(
                {"children": _build_subtrees(leaves, levels[1:], name)}
                if levels[1:]
                else {"number": leaves[0].number}
            ),
        }
        for name, leaves in sorted(shards_by_node.items())
    ]


def _select_shard(key_hash: Column, nodes: Column, height: int) -> Column:
    """Select the node with the earliest arrival time and recurse to a shard. ``height`` is the number of levels below."""

    def to_sort_key(node: Column, index: Column) -> Column:
        return struct(
            _arrival_time(key_hash, node, height).alias("time"), index.alias("index")
        )

    selected_node = nodes[array_min(transform(nodes, to_sort_key))["index"]]
    if not height:
        return selected_node["number"]
    return let(
        selected_node["children"],
        lambda children: _select_shard(key_hash, children, height - 1),
    )


def _exponential_draw(key_hash: Column, node: Column) -> Column:
    uniform = (shiftrightunsigned(xxhash64(key_hash, node["name"]), 12) + 0.5) / 2.0**52
    return -log(uniform) / node["weight"]


def _arrival_time(key_hash: Column, node: Column, height: int) -> Column:
    """Return the node's exponential draw plus any delay from vacant shards. Fully occupied subtrees are not traversed."""
    delay = lit(inf)
    if height:
        first_arrival = array_min(
            transform(
                node["children"],
                lambda child: _arrival_time(key_hash, child, height - 1),
            )
        )
        delay = first_arrival - array_min(
            transform(
                node["children"], lambda child: _exponential_draw(key_hash, child)
            )
        )
    return _exponential_draw(key_hash, node) + when(
        node["has_vacancy"], delay
    ).otherwise(0.0)
