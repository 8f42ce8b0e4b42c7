"""Synthetic training data for the secret scanner, for use when no hand-labelled examples are available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat,
    concat_ws,
    crc32,
    elt,
    initcap,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    right,
    sequence,
    sha2,
    size,
    stack,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from reelscore.llm.columns import constant, let, null_to_empty

# Words that are common in source code, file paths and configuration, but rare in prose.
CODE_WORDS = """
    abstract access account adapter add api app application array async auth backup bean binding block buffer build
    byte cache callback check class client column config connection context controller convert count create data
    database debug default delete dependency device directory download element error event exception execute export
    factory field file filter find format function generate get global handler hash header helper http id image impl
    index info init input instance interface invalid item java job json key layout length library list listener load
    local lock log manager map max message method min model module name network node null number object offset option
    output package page param parse path pool process property provider proxy public query queue read registry remove
    request resolve resource response result schema server service session set settings size socket source static
    status stream string sync system table task test thread time timeout type update url user util validate value
    version view widget window worker wrapper write xml zone
""".split()
WORDS_PER_SAMPLE = 3


def generate_labelled_strings(
    docs: DataFrame, max_docs: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Generate (``string``, ``is_random``) rows from the words of up to ``max_docs`` documents sampled by ID hash.

    Negative examples join these words or ``CODE_WORDS`` in common identifier and path styles, and also include numbers
    and separator lines. Positive (random) examples are SHA-256 digests of the sampled phrases in common key encodings.
    """
    ids = (
        docs.select(col(id_col).alias("id"))
        .distinct()
        .orderBy(xxhash64("id"))
        .limit(max_docs)
    )
    texts = docs.select(
        col(id_col).alias("id"), null_to_empty(text_col).alias("text")
    ).join(broadcast(ids), "id")

    doc_words = regexp_extract_all(
        lower("text"), lit(r"(?<!\S)[a-z]{2,14}(?![\p{L}\p{N}])"), 0
    )
    phrases = texts.distinct().select(
        "id", posexplode(let(doc_words, _chunk_words)).alias("place", "words")
    )
    code_words = constant(CODE_WORDS, "array<string>")
    indices = (
        pmod(F.hash("id", "place", lit(i)), lit(len(CODE_WORDS)))
        for i in range(WORDS_PER_SAMPLE)
    )
    code_phrase = when(
        col("place") % 2 == 0, array(*(code_words[index] for index in indices))
    )
    digest = sha2(concat_ws(" ", "id", "place", "words"), 256)
    phrases = phrases.select(
        code_phrase.otherwise(col("words")).alias("words"), digest.alias("digest")
    )

    negative = _non_random_string(col("words"), col("digest"))
    positive = _random_string(col("digest"))
    return phrases.select(
        stack(lit(2), negative, lit(False), positive, lit(True)).alias(
            "string", "is_random"
        )
    )


def _chunk_words(words: Column) -> Column:
    return transform(
        sequence(lit(0), size(words), lit(WORDS_PER_SAMPLE)),
        lambda i: F.slice(words, i + 1, WORDS_PER_SAMPLE),
    )


def _choose_by_hash(digest: Column, *choices: Column) -> Column:
    return elt(pmod(F.hash(digest), lit(len(choices))) + 1, *choices)


def _non_random_string(words: Column, digest: Column) -> Column:
    digits = crc32(digest).cast("string")
    pascal_case = array_join(transform(words, lambda word: initcap(word)), "")
    snake_case = array_join(words, "_")
    return _choose_by_hash(
        digest,
        pascal_case,
        concat(pascal_case, right(digits, lit(2))),
        snake_case,
        upper(snake_case),
        concat_ws("_", snake_case, digits),
        concat_ws("-", right(digits, lit(4)), words),
        array_join(words, "/"),
        repeat(
            substring(lit("-_/+"), pmod(xxhash64(digest), lit(4)).cast("int") + 1, 1), 4
        ),
    )


def _random_string(digest: Column) -> Column:
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/", "")
    return _choose_by_hash(
        digest,
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        regexp_replace(alphanumeric, "[0-9]", ""),
        upper(alphanumeric),
        lower(alphanumeric),
    )
