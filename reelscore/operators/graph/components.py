"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from reelscore.operators.joins import lookup_join
from reelscore.scratch import checkpoint, stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``source``-``target`` edges with a representative of its ``component``.

    Each iteration contracts nearby nodes and removes a constant fraction of them, so the number of
    iterations is logarithmic in a component's size and does not depend on its diameter. A node's neighbours
    are only aggregated to a minimum, never collected into a list.
    """
    edges = input_edges.select("source", "target")
    contractions = []
    while not contractions or not edges.isEmpty():
        contractions.append(
            checkpoint(_choose_representatives(edges, seed=len(contractions)))
        )
        source_relabelled = _relabel(
            edges, "source", contractions[-1], salt_by="target"
        ).distinct()
        edges = stage(
            _relabel(source_relabelled, "target", contractions[-1])
            .filter("source != target")
            .selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            .distinct()
        )

    # Compose the mappings in reverse, so each is joined only once, to the smaller result of the later iterations.
    labels = contractions.pop()
    while contractions:
        labels = _relabel(contractions.pop(), "component", labels, salt_by="node")
    return stage(labels)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour or to that neighbour's own lowest-hash neighbour.

    Taking the lower of the two contracts a whole star, such as a compilation and its titles, in one iteration.
    """
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    first_hop = adjacency.groupBy("node").agg(
        expr(f"min(struct(xxhash64({seed}, neighbour), neighbour)) AS pick")
    )
    second_hop = first_hop.selectExpr("node AS picked", "pick AS next_pick")
    joined = lookup_join(
        first_hop.withColumn("picked", col("pick.neighbour")),
        second_hop,
        "picked",
        salt_by="node",
    )
    return joined.selectExpr("node", "least(pick, next_pick).neighbour AS component")


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, salt_by: str | None = None
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    labelled = lookup_join(df, label_lookup, column, "left", salt_by)
    return labelled.withColumn(column, coalesce("_label", column)).select(*df.columns)
