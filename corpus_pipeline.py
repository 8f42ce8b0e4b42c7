"""Build sharded training data from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory. Every stage returns empty
output for empty input, processes texts of any length without truncation, and passes extra columns through unchanged.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelscore.llm.columns import word_count
from reelscore.llm.corpus import read_benchmark, read_documents
from reelscore.llm.decontamination import drop_contaminated
from reelscore.llm.mixing import mix_documents
from reelscore.llm.quality import drop_low_quality
from reelscore.llm.queries import MIX_CONFIG, SHARDS, corpus_quality_model
from reelscore.llm.sharding import assign_shards, uniform_layout, write_shards
from reelscore.llm.simhash import drop_near_duplicates
from reelscore.scratch import stage
from reelscore.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus's labelled documents.

    The result depends only on the text, so duplicate rows are kept or dropped together. Null text is treated as
    empty. If there are no labels, all documents are kept.
    """
    return drop_low_quality(docs, corpus_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Null and blank texts form one group. Null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the corpus's benchmark.

    The result depends only on the text. Null and empty texts are kept, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count.

    Null is treated as a separate source. Documents with no words are dropped, and duplicate rows count separately.
    """
    return mix_documents(docs, MIX_CONFIG, word_count("text"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and a slot within it, overwriting existing columns with those names.

    No rows are dropped. Rows with the same id (including null) share a shard, and duplicates get consecutive slots.
    """
    return assign_shards(docs, uniform_layout(SHARDS), tiebreak=["text"])


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a corpus folder and write its shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder of the tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session("corpus pipeline"), args.input), args.output)


if __name__ == "__main__":
    main()
