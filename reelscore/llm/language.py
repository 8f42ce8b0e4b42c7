"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The model is trained with follow-the-regularised-leader (FTRL) using L1 and L2 penalties (McMahan et al., KDD 2013),
which leaves most weights at zero. Probabilities are then calibrated by temperature scaling on a held-out set
(Guo et al., ICML 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from reelscore.functions.columns import unique_temp_column_names
from reelscore.llm.columns import map_texts, to_utf8
from reelscore.llm.hashing import char_ngram_buckets, count_buckets
from reelscore.llm.training import collect_labelled_sample, softmax

UNDETERMINED = "und"
CHAR_NGRAMS = range(1, 4)
# Every nth example is held out for calibration.
CALIBRATE_EVERY = 5
# Each training text is augmented with an excerpt of up to this many words so that the model also handles short texts.
EXCERPT_WORDS = 6
TEMPERATURES = np.geomspace(0.02, 50, 200)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings: sample size limits, feature space size, learning rate and regularisation."""

    max_rows: int = 5000
    max_bytes: int = 20 << 20
    bucket_bits: int = 18
    epochs: int = 2
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with sparse weights.

    ``rows`` maps each bucket to its row in ``weights``. Buckets with no non-zero weight share a single row of zeros.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated logit for each language."""
        buckets, values = _tf_idf(text, self.idf)
        return (values @ self.weights.take(self.rows.take(buckets), axis=0)).astype(
            np.float64
        )

    def predict(self, texts: Iterator[bytes]) -> Iterator[tuple[str, float]]:
        """Yield the most likely language and its probability for each text."""
        for raw in texts:
            text = raw.decode(errors="replace")
            if self.languages and any(map(str.isalpha, text)):
                probabilities = softmax(self.logits(text) / self.temperature)
                yield self.languages[probabilities.argmax()], float(probabilities.max())
            else:
                yield UNDETERMINED, 0.0


def fit_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a language classifier on the labelled documents that contain at least one letter.

    Document frequencies are computed over all such documents. The weights are fitted on a size-limited sample that is
    balanced across languages. The sample is deduplicated and excludes rows with a null id.
    """
    labelled_df = docs.filter(isnotnull(label_col) & col(text_col).rlike(r"\p{L}"))
    idf = inverse_document_frequencies(
        labelled_df.select(to_utf8(text_col)), settings.bucket_bits
    )
    texts = labelled_df.select(id_col, text_col)
    labels = labelled_df.select(id_col, col(label_col).cast("string"))
    sample = collect_labelled_sample(
        texts,
        labels,
        settings.max_rows,
        settings.max_bytes,
        balanced=True,
        seed=settings.seed,
    )

    languages = tuple(sorted({label for _, label in sample}))
    training_set, calibration_set = [], []
    for class_idx, language in enumerate(languages):
        language_texts = (
            text.decode(errors="replace") for text, label in sample if label == language
        )
        for position, text in enumerate(language_texts, start=1):
            (training_set if position % CALIBRATE_EVERY else calibration_set).append(
                (text, class_idx)
            )
    model = LanguageModel(
        languages, idf, *_fit_ftrl(training_set, idf, len(languages), settings)
    )
    return replace(model, temperature=_fit_temperature(model, calibration_set))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only each row's full text.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the model had no
    training examples. Ties are broken by language name in ascending order. All rows are preserved, and existing columns
    with the output names are overwritten. Does not trigger a shuffle.
    """
    (pred_col,) = unique_temp_column_names(docs, "guess")
    pred_df = docs.withColumn(
        pred_col,
        map_texts(model.predict, text_col, "struct<language: string, score: double>"),
    )
    return pred_df.withColumns(
        {"lang_pred": col(pred_col).language, "score": col(pred_col).score}
    ).drop(pred_col)


def inverse_document_frequencies(texts: DataFrame, bits: int) -> np.ndarray:
    """Compute the smoothed IDF of every bucket over a column of UTF-8 texts, pre-aggregating within each partition."""
    doc_count_idx = 1 << bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(doc_count_idx + 1, np.int64)
        for batch in batches:
            counts[doc_count_idx] += batch.num_rows
            for text in batch.column(0):
                counts[
                    _term_counts(text.as_py().decode(errors="replace"), bits)[0]
                ] += 1
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "texts": counts[nonzero_buckets]}
        )

    totals = (
        texts.mapInArrow(count_partition, "bucket bigint, texts bigint")
        .groupBy("bucket")
        .sum("texts")
        .toArrow()
    )
    frequencies = np.zeros(doc_count_idx + 1)
    frequencies[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return (
        1 + np.log((1 + frequencies[doc_count_idx]) / (1 + frequencies[:doc_count_idx]))
    ).astype(np.float32)


def _term_counts(text: str, bits: int) -> SparseVector:
    return count_buckets(char_ngram_buckets(f" {text.lower()} ", CHAR_NGRAMS, bits))


def _tf_idf(text: str, idf: np.ndarray) -> SparseVector:
    """Return the L2-normalised TF-IDF vector, using sublinear term frequency."""
    buckets, counts = _term_counts(text, len(idf).bit_length() - 1)
    values = (1 + np.log(counts)) * idf.take(buckets)
    return buckets, values / np.sqrt(values @ values)


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    start = rng.integers(max(len(words), 1))
    return " ".join(words[start : start + 1 + rng.integers(EXCERPT_WORDS)])


def _fit_ftrl(
    examples: Sequence[tuple[str, int]],
    idf: np.ndarray,
    num_classes: int,
    settings: LanguageSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Train with FTRL-Proximal and return the ``rows`` and ``weights`` of a ``LanguageModel``."""
    rng = np.random.default_rng(settings.seed)
    vectors = [
        (_tf_idf(part, idf), label)
        for text, label in examples
        for part in (text, _sample_excerpt(text, rng))
    ]
    is_observed = np.zeros(len(idf), bool)
    for (buckets, _), _ in vectors:
        is_observed[buckets] = True
    bucket_to_row = np.cumsum(is_observed) - 1
    # Per-weight FTRL state: z (the sum of gradients minus the proximal terms) and the L2 norm of past gradients.
    z_state, norm_state = np.zeros((2, is_observed.sum(), num_classes), np.float32)

    def compute_weights(z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -settings.l1, settings.l1)
        return -soft_thresholded / (
            (settings.beta + norm) / settings.alpha + settings.l2
        )

    for _ in range(settings.epochs):
        for example_idx in rng.permutation(len(vectors)):
            (buckets, values), label = vectors[example_idx]
            idx = bucket_to_row.take(buckets)
            z, norm = z_state.take(idx, axis=0), norm_state.take(idx, axis=0)
            weights = compute_weights(z, norm)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            new_norm = np.sqrt(norm**2 + gradient**2)
            z_state[idx], norm_state[idx] = (
                z + gradient - (new_norm - norm) / settings.alpha * weights,
                new_norm,
            )

    weights = compute_weights(z_state, norm_state)
    is_nonzero = weights.any(axis=1)
    rows = np.zeros(len(idf), np.int32)
    rows[np.flatnonzero(is_observed)[is_nonzero]] = 1 + np.arange(is_nonzero.sum())
    return rows, np.vstack(
        [np.zeros((1, num_classes), np.float32), weights[is_nonzero]]
    )


def _fit_temperature(
    model: LanguageModel, examples: Sequence[tuple[str, int]]
) -> float:
    """Return the temperature that minimises cross-entropy.

    Label smoothing keeps the temperature from collapsing towards zero when every example is classified correctly.
    """
    if not examples:
        return 1.0
    logits = np.array([model.logits(text) for text, _ in examples])
    smoothing = 1 / (len(examples) + 2)
    targets = (
        np.eye(len(model.languages))[[label for _, label in examples]] * (1 - smoothing)
        + smoothing / logits.shape[1]
    )

    def cross_entropy(temperature: float) -> float:
        scaled = logits / temperature
        return (
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        ).sum()

    return float(min(TEMPERATURES, key=cross_entropy))
