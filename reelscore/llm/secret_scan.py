"""Secret scanning in pure Spark SQL, using known patterns and random-string detection.

Two first-order, character-level Markov models are trained on labelled samples: one on random strings and one on
ordinary identifiers. A long token is flagged as a secret if it is much more likely under the random-string model.
"""

import string
from collections import Counter
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from reelscore.functions.columns import ColumnLike
from reelscore.llm.columns import constant, let, null_to_empty

RANDOM_KIND = "random"
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
TOKEN_CHARACTER = "[a-zA-Z0-9+/_-]"
MIN_TOKEN_LENGTH = 16
# A first-order Markov chain cannot detect repetition, so tokens with few distinct characters are not scored.
MIN_DISTINCT_CHARS = 6
# Minimum log-likelihood ratio, in nats, that a token must reach in total and per character.
MIN_LOG_RATIO = 5.0
MIN_LOG_RATIO_PER_CHAR = 0.15
# Weight of the character-class estimate in each transition probability. This smoothing keeps ordinary words
# in languages missing from the training samples from being flagged as random.
CLASS_SMOOTHING_WEIGHT = 0.5


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. Capture ``group`` is the value, which must end the match and be at least ``min_length`` long."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
_TOKEN_PATTERN = SecretPattern(RANDOM_KIND, f"{TOKEN_CHARACTER}{{{MIN_TOKEN_LENGTH},}}")
_SPAN_FIELDS = ("kind", "start", "end", "value_start")


@dataclass(frozen=True)
class RandomnessModel:
    """``ratios[a][b]`` is the log-likelihood ratio (random vs. ordinary) of character b following character a."""

    ratios: list[list[float]]

    def log_ratio(self, token: ColumnLike) -> Column:
        """Sum the log-likelihood ratios of the token's transitions. Out-of-alphabet transitions contribute zero."""
        ratio_table = constant(
            [[0.0] * (len(ALPHABET) + 1), *([0.0, *row] for row in self.ratios)],
            "array<array<double>>",
        )

        def add_transition(acc: Column, char_index: Column) -> Column:
            return struct(
                char_index.alias("last"),
                (acc["sum"] + ratio_table[acc["last"]][char_index]).alias("sum"),
            )

        char_indices = transform(
            split(token, ""), lambda char: position(char, lit(ALPHABET))
        )
        initial = struct(lit(0).alias("last"), lit(0.0).alias("sum"))
        return aggregate(char_indices, initial, add_transition, lambda acc: acc["sum"])


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models on the ``string`` and ``is_random`` columns, ignoring rows with a null.

    Transitions are counted in Spark, giving at most two counts per character bigram. With no samples the two
    models are identical and no token is flagged as random.
    """
    bigrams = regexp_extract_all("string", lit(f"(?=({TOKEN_CHARACTER}{{2}}))"), 1)
    counts = (
        samples.select("is_random", explode(bigrams).alias("pair"))
        .groupBy("is_random", "pair")
        .count()
        .collect()
    )
    random_probs, ordinary_probs = (
        _transition_probabilities(
            Counter(
                {
                    bigram: count
                    for label, bigram, count in counts
                    if label is target_label
                }
            )
        )
        for target_label in (True, False)
    )
    return RandomnessModel(
        [
            [
                round(log(random_probs[a + b] / ordinary_probs[a + b]), 3)
                for b in ALPHABET
            ]
            for a in ALPHABET
        ]
    )


def secret_spans(
    text: ColumnLike,
    model: RandomnessModel,
    patterns: tuple[SecretPattern, ...] = PATTERNS,
) -> Column:
    """Return all secrets in the text as an array of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    ``value_start`` is the offset of the value to redact, after any key name and separator. Each pattern is matched
    independently, leftmost first and without overlap. Random tokens are reported as kind ``random``, even where a
    pattern also matches. Spans are sorted by start, then by pattern order. Null or empty text gives an empty array.
    """
    text = null_to_empty(text)

    def build_spans(matches: Column, rank: int, pattern: SecretPattern) -> Column:
        def to_span(match: Column) -> Column:
            value = regexp_extract(match["text"], pattern.regex, pattern.group)
            return struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                lit(pattern.kind).alias("kind"),
                match["end"].alias("end"),
                (match["end"] - length(value)).alias("value_start"),
            )

        return F.filter(
            transform(matches, to_span),
            lambda span: span["end"] - span["value_start"] >= pattern.min_length,
        )

    def is_random(match: Column) -> Column:
        threshold = greatest(
            lit(MIN_LOG_RATIO), MIN_LOG_RATIO_PER_CHAR * (match["end"] - match["start"])
        )
        has_enough_distinct_chars = (
            size(array_distinct(split(match["text"], ""))) >= MIN_DISTINCT_CHARS
        )
        return has_enough_distinct_chars & (model.log_ratio(match["text"]) >= threshold)

    pattern_spans = (
        build_spans(locate_matches(text, pattern.regex), rank, pattern)
        for rank, pattern in enumerate(patterns)
    )
    random_spans = build_spans(
        F.filter(locate_matches(text, _TOKEN_PATTERN.regex), is_random),
        len(patterns),
        _TOKEN_PATTERN,
    )
    sorted_spans = sort_array(concat(*pattern_spans, random_spans))
    return transform(
        sorted_spans,
        lambda span: struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
    )


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace a ``secrets`` column holding each row's ``secret_spans``. Does not shuffle."""
    return docs.withColumn("secrets", secret_spans(text_col, model))


def locate_matches(text: Column, regex: str) -> Column:
    """Return the ``text``, ``start`` and ``end`` of every match. The regex must not match the empty string.

    Spark returns matches without offsets, so offsets are computed as prefix sums of the match and gap lengths.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return zip_with(
            matches,
            ends,
            lambda match, end: struct(
                match.alias("text"),
                (end - length(match)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(regex), 0),
        lambda matches: when(size(matches) > 0, add_offsets(matches)).otherwise(
            array()
        ),
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending to an array would be quadratic in the number of matches."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan(values: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(values)))), values, scan_step)

    return let(numbers, scan)


def _transition_probabilities(counts: Counter) -> dict[str, float]:
    """Estimate P(second | first) for each bigram, interpolated with the character-class transition probability."""
    char_to_class = {
        char: char_class for char_class in CHARACTER_CLASSES for char in char_class
    }
    class_counts = Counter()
    for (first, second), count in counts.items():
        class_counts[char_to_class[first], char_to_class[second]] += count

    probabilities = {}
    for first in ALPHABET:
        total = sum(counts[first + second] for second in ALPHABET)
        class_total = sum(
            class_counts[char_to_class[first], char_class]
            for char_class in CHARACTER_CLASSES
        )
        for second in ALPHABET:
            count_per_char = class_counts[
                char_to_class[first], char_to_class[second]
            ] / len(char_to_class[second])
            class_prob = (count_per_char + 1) / (class_total + len(ALPHABET))
            char_prob = (counts[first + second] + class_prob) / (total + 1)
            probabilities[first + second] = (
                CLASS_SMOOTHING_WEIGHT * class_prob
                + (1 - CLASS_SMOOTHING_WEIGHT) * char_prob
            )
    return probabilities
