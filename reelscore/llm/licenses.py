"""License detection in pure Spark SQL: TF-IDF cosine similarity to templates, then directory-based inheritance."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from reelscore.functions.columns import ColumnLike, unique_temp_column_names
from reelscore.llm.columns import constant, let, null_to_empty
from reelscore.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from reelscore.operators.joins import lookup_join
from reelscore.scratch import checkpoint, stage

MIN_COSINE = 0.85
LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*|\.lesser)?(\.(txt|md|rst))?$"

_TERM_PATTERN = r"[\p{L}\p{N}]+"
# A sentence ends at a line break, or at end punctuation before a capital. A paragraph ends at a line with no words.
_SENTENCE_END_PATTERN = r"\n|[.!?] +(?=\p{Lu})"
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_NON_COMMENT_LINE_PATTERN = r"(?m)^(?![ \t]*+(#|//|/?\*|--|;|%)).*$"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Detect each file's license. Drops the text column and adds or overwrites these columns:

    - ``license``: the identifier of the best-matching (identifier, text) template, or null;
    - ``similarity``: the cosine similarity to that template;
    - ``license_origin``: ``header`` or ``license_file`` if the file declares the license itself, else ``inherited``;
    - ``license_path``: the declaring file. Files inherit from the nearest directory with a recognized license file.

    Every sentence, paragraph and comment block is compared, regardless of position. License files are also compared
    as a whole. Ties are broken by lowest identifier, then path. Files with null or empty text can only inherit a
    license, and files with a null path never inherit. Duplicate rows are kept and each counts toward the document
    frequencies.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    file_id, passages, folder, direct, inherited = unique_temp_column_names(
        files, "file", "passages", "folder", "own", "above"
    )
    doc_terms = files.select(explode(array_distinct(_tokenize(text_col))).alias("term"))
    doc_freqs = stage(doc_terms.groupBy("term").count())
    idf = 1 + log((1 + files.count()) / (1 + coalesce("count", lit(0))))
    vectors = _template_vectors(doc_freqs, idf, templates)

    is_license_file = coalesce(col(path_col).rlike(LICENSE_FILE_PATTERN), lit(False))
    candidates = _candidate_passages(
        null_to_empty(text_col),
        is_license_file,
        _prefix_filter_terms(vectors, min_cosine),
    )
    # Materialize the rows so that the generated IDs stay stable.
    indexed = stage(
        files.withColumns(
            {file_id: monotonically_increasing_id(), passages: candidates}
        ).drop(text_col)
    )
    matches = _best_matches(
        indexed.select(file_id, passages), doc_freqs, idf, vectors, min_cosine
    ).toDF(file_id, direct)
    declared = stage(
        indexed.drop(passages)
        .join(matches, file_id, "left")
        .withColumn(folder, _parent_directory(path_col))
    )

    notices = declared.filter(is_license_file & isnotnull(direct)).select(
        folder, _with_source_path(direct, path_col)
    )
    nearest = _nearest_ancestor_notices(declared.select(folder), notices).toDF(
        folder, inherited
    )
    resolved = coalesce(_with_source_path(direct, path_col), inherited)
    origin = when(
        isnotnull(direct), when(is_license_file, "license_file").otherwise("header")
    )
    output_cols = {
        "license": resolved["license"],
        "similarity": -resolved["negated_cosine"],
        "license_origin": origin.when(isnotnull(inherited), "inherited"),
        "license_path": resolved["path"],
    }
    return (
        lookup_join(declared, nearest, folder, "left", file_id)
        .withColumns(output_cols)
        .drop(file_id, folder, direct, inherited)
    )


def _tokenize(text: ColumnLike) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _parent_directory(path: ColumnLike) -> Column:
    """Return the path up to and including its last slash, or an empty string for top-level files."""
    return regexp_extract(path, "(?s)^.*/", 0)


def _with_source_path(match_col: str, path_col: str) -> Column:
    return col(match_col).withField("path", col(path_col))


def _tf_idf_vectors(texts: DataFrame, doc_freqs: DataFrame, idf: Column) -> DataFrame:
    """Convert (``key``, ``text``) rows to (``key``, ``term``, ``weight``) rows, L2-normalized per key."""
    grouped = texts.select("key", explode(_tokenize("text")).alias("term")).groupBy(
        "key", "term"
    )
    term_stats = lookup_join(
        grouped.agg(count("*").alias("times")), doc_freqs, "term", "left", salt_by="key"
    )
    weight = (1 + log("times")) * idf
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy("key")))
    return term_stats.select("key", "term", (weight / norm).alias("weight"))


def _template_vectors(
    doc_freqs: DataFrame, idf: Column, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return (``template``, ``term``, ``template_weight``) rows, at most one per word in the templates."""
    records = [
        {"key": {"license": name, "index": index}, "text": text}
        for index, (name, text) in enumerate(templates)
    ]
    schema = "array<struct<key: struct<license: string, index: int>, text: string>>"
    texts = doc_freqs.sparkSession.range(1, numPartitions=1).select(
        inline(constant(records, schema))
    )
    vocabulary = texts.select(explode(_tokenize("text")).alias("term"))
    vocab_freqs = checkpoint(doc_freqs.join(broadcast(vocabulary), "term", "left_semi"))
    return checkpoint(
        _tf_idf_vectors(texts, broadcast(vocab_freqs), idf).toDF(
            "template", "term", "template_weight"
        )
    )


def _prefix_filter_terms(vectors: DataFrame, min_cosine: float) -> Column:
    """Return the prefix filter terms. Any matching passage contains at least one of them.

    Each template's terms are taken in descending weight order until the rest alone cannot reach ``min_cosine``.
    """
    by_template = defaultdict(list)
    for template, term, weight in vectors.collect():
        by_template[template].append((weight**2, term))
    prefix_terms = set()
    for terms in by_template.values():
        remaining_sq_norm = 1 + 1e-6
        for sq_weight, term in sorted(terms, reverse=True):
            if remaining_sq_norm >= min_cosine**2:
                prefix_terms.add(term)
                remaining_sq_norm -= sq_weight
    return constant(sorted(prefix_terms), "array<string>")


def _candidate_passages(
    text: Column, is_license_file: Column, prefix_terms: Column
) -> Column:
    """Return the distinct passages that contain a prefix filter term. No other passage can match."""
    passages = concat(
        split(text, _SENTENCE_END_PATTERN),
        split(text, _PARAGRAPH_END_PATTERN),
        split(
            regexp_replace(text, _NON_COMMENT_LINE_PATTERN, ""), _PARAGRAPH_END_PATTERN
        ),
        array(when(is_license_file, text)),
    )
    candidates = F.filter(
        array_distinct(passages),
        lambda passage: arrays_overlap(_tokenize(passage), prefix_terms),
    )
    return when(arrays_overlap(_tokenize(text), prefix_terms), candidates)


def _best_matches(
    files: DataFrame,
    doc_freqs: DataFrame,
    idf: Column,
    vectors: DataFrame,
    min_cosine: float,
) -> DataFrame:
    """Return the best template match for each (file, passages) row, as a struct that sorts better matches first."""
    passages = files.toDF("file", "passages").select(
        "file", posexplode("passages").alias("passage", "text")
    )
    weights = _tf_idf_vectors(
        passages.select(struct("file", "passage").alias("key"), "text"), doc_freqs, idf
    )
    # Round away floating-point noise that depends on summation order.
    cosine = F.round(F.sum(col("weight") * col("template_weight")), 9).alias("cosine")
    cosines = (
        weights.join(broadcast(vectors), "term").groupBy("key", "template").agg(cosine)
    )
    name = col("template.license")
    match = struct(
        (name == ALL_RIGHTS_RESERVED).alias("weak"),
        (-col("cosine")).alias("negated_cosine"),
        name,
    )
    return (
        cosines.filter(col("cosine") >= min_cosine)
        .groupBy("key.file")
        .agg(F.min(match))
    )


def _nearest_ancestor_notices(folders: DataFrame, notices: DataFrame) -> DataFrame:
    """Map each distinct folder to the best notice in its nearest ancestor that has one, including the folder itself."""
    best_notices = (
        notices.toDF("ancestor", "notice")
        .groupBy("ancestor")
        .agg(F.min("notice").alias("notice"))
    )

    def ancestor_paths(segments: Column) -> Column:
        depths = sequence(lit(0), size(segments))
        return transform(
            depths, lambda depth: array_join(F.slice(segments, 1, depth), "")
        )

    segments = regexp_extract_all("folder", lit("[^/]*/"), 0)
    ancestors = (
        folders.toDF("folder")
        .distinct()
        .withColumn("ancestor", explode(let(segments, ancestor_paths)))
    )
    ancestor_notices = lookup_join(
        ancestors, best_notices, "ancestor", salt_by="folder"
    )
    return ancestor_notices.groupBy("folder").agg(max_by("notice", length("ancestor")))
