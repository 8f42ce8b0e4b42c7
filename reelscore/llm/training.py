"""Shared utilities for the text classifiers: bounded, deterministic sampling of labelled texts, and softmax."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, broadcast, col, length, lit, xxhash64

from reelscore.llm.columns import constant, to_utf8
from reelscore.operators.joins import broadcast_if_small
from reelscore.scratch import checkpoint


def collect_labelled_sample(
    texts: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False,
    seed: int = 0,
) -> list[tuple[bytes, object]]:
    """Collect up to ``max_rows`` untruncated texts with their labels, in seeded order, totalling at most ``max_bytes``.

    The inputs are (id, text) and (id, label). Sampling is hash-based, so it is independent of partitioning.
    With ``balanced``, each label gets an equal share, limited by its available rows. Null ids and labels are dropped
    and duplicate rows count once. An id with multiple labels yields one example per label. If an id has multiple
    texts, the lexicographically smallest is used.
    """
    labels = labels.toDF("id", "label").dropna().distinct()
    sort_key = (xxhash64(lit(seed), "id", "label") / 2.0**64) + 0.5
    if balanced:
        labels = labels.join(
            broadcast_if_small(labels.groupBy("label").count()), "label"
        )
        sort_key = sort_key * col("count")
    sampled_labels = (
        labels.select("id", "label", sort_key.alias("draw"))
        .orderBy("draw", "id")
        .limit(max_rows)
    )

    sample = checkpoint(
        texts.toDF("id", "text")
        .join(broadcast(checkpoint(sampled_labels)), "id")
        .groupBy("draw", "label")
        .agg(F.min(to_utf8("text")).alias("text"))
    )
    selected_keys, remaining_bytes = [], max_bytes
    for key, num_bytes in sorted(sample.select("draw", length("text")).collect()):
        if num_bytes <= remaining_bytes:
            selected_keys.append(key)
            remaining_bytes -= num_bytes
    rows = sample.filter(
        array_contains(constant(selected_keys, "array<double>"), col("draw"))
    ).collect()
    return [(bytes(row.text), row.label) for row in sorted(rows)]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
