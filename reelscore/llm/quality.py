"""A fastText-style quality classifier using subword embeddings (Joulin et al., "Bag of Tricks", EACL 2017).

A text is represented by the mean embedding of its hashed words, word bigrams and character n-grams. A softmax layer
maps that mean to the probability of label 1. Both layers are trained by stochastic gradient descent.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelscore.llm.columns import map_texts
from reelscore.llm.hashing import (
    char_ngram_buckets,
    count_buckets,
    to_buckets,
    word_hashes,
)
from reelscore.llm.training import collect_labelled_sample, softmax

CHAR_NGRAMS = range(2, 5)
NUM_FEATURE_TYPES = 3
# Below 0.5 to favor recall: dropping a good document costs more than keeping a borderline one.
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualitySettings:
    """Training sample limits, model size and SGD hyperparameters."""

    max_rows: int = 3000
    max_bytes: int = 12 << 20
    bucket_bits: int = 16
    dimensions: int = 8
    steps: int = 10_000
    max_epochs: int = 30
    embedding_rate: float = 2.0
    output_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus a softmax output layer over labels 0 and 1."""

    bucket_bits: int
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Iterator[bytes]) -> Iterator[float]:
        """Yield the probability of label 1 for each text."""
        for text in texts:
            indices, weights = subword_bag(text, self.bucket_bits)
            hidden = (weights @ self.embeddings.take(indices, axis=0)).astype(
                np.float64
            )
            yield float(softmax(hidden @ self.output + self.bias)[1])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train on a bounded sample of the documents labelled 0 or 1 in ``labels``.

    Other label values, null IDs and labels with no matching document are ignored, and duplicate rows count once.
    With no training examples, the model scores every text 0.5.
    """
    texts = docs.select(id_col, text_col)
    valid_labels = labels.select(id_col, col(label_col).cast("int")).filter(
        col(label_col).isin(0, 1)
    )
    valid_labels = valid_labels.join(
        texts.select(id_col).distinct(), id_col, "left_semi"
    )
    sample = collect_labelled_sample(
        texts, valid_labels, settings.max_rows, settings.max_bytes, seed=settings.seed
    )
    return _fit_sgd(sample, settings)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0) without a shuffle.

    The score is computed from the full text and nothing else. Null and empty texts are scored by the bias alone.
    All rows are kept, and existing columns with these names are overwritten.
    """
    scored = docs.withColumn("score", map_texts(model.scores, text_col, "double"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep only the rows that ``score_quality`` predicts as 1. Columns are unchanged."""
    return docs.filter(map_texts(model.scores, text_col, "double") >= threshold)


def subword_bag(text: bytes, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct embedding indices and their pooling weights. Sensitive to case and punctuation.

    Words, word bigrams and character n-grams each get their own ``2 ** bucket_bits`` buckets and a third of the total
    weight, so that the more numerous character n-grams do not dominate the word features.
    """
    hashes = word_hashes(text)
    features_by_type = (
        [to_buckets(hashes, bucket_bits)],
        # Bigrams use the difference of their word hashes, so all doubled words share an embedding, even unseen ones.
        [to_buckets(np.diff(hashes), bucket_bits)],
        char_ngram_buckets(
            f" {text.decode(errors='replace')} " if len(hashes) else "",
            CHAR_NGRAMS,
            bucket_bits,
        ),
    )
    indices, weights = [], []
    for feature_type, (buckets, counts) in enumerate(
        map(count_buckets, features_by_type)
    ):
        indices.append(buckets + (feature_type << bucket_bits))
        weights.append(counts / max(NUM_FEATURE_TYPES * counts.sum(), 1))
    return np.concatenate(indices), np.concatenate(weights)


def _fit_sgd(
    sample: Sequence[tuple[bytes, int]], settings: QualitySettings
) -> QualityModel:
    """Minimize cross-entropy with per-example SGD, decaying the learning rates linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros(
        (NUM_FEATURE_TYPES << settings.bucket_bits, settings.dimensions), np.float32
    )
    output = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)

    features = [subword_bag(text, settings.bucket_bits) for text, _ in sample]
    train_order = np.concatenate(
        [rng.permutation(len(sample)) for _ in range(settings.max_epochs)]
    )[: settings.steps]
    for step, example_idx in enumerate(train_order):
        indices, weights = features[example_idx]
        vectors = embeddings.take(indices, axis=0)
        hidden = weights @ vectors

        error = softmax(hidden @ output + bias)
        error[sample[example_idx][1]] -= 1
        error *= 1 - step / len(train_order)
        if len(indices):
            # Normalize the step size so that the change in logits does not depend on the number of features.
            step_size = settings.embedding_rate / (
                (weights @ weights) * np.var(output, axis=1).sum()
            )
            embeddings[indices] = vectors - np.outer(
                step_size * weights, output @ error
            )
        output -= settings.output_rate * np.outer(
            hidden / max(hidden @ hidden, 1), error
        )
        bias -= settings.output_rate * error
    return QualityModel(settings.bucket_bits, embeddings, output, bias)
