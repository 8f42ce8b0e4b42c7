"""Streaming aggregations for the genre dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from reelscore.functions.text import title_key
from reelscore.operators.joins import broadcast_if_small, prefilter_by_keys
from reelscore.operators.ranking import first_per_group
from reelscore.plans.genres.soundtracks import (
    count_composer_mentions,
    rank_composers_by_mentions,
)
from reelscore.plans.genres.stats import summary_mean_columns
from reelscore.plans.relations import explode_genres, flatten_documents
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir, read_table
from reelscore.sources.tables import Warehouse
from reelscore.streaming.job import StreamJob


class GenreStatsAggregator(StreamJob):
    """Writes summary statistics per genre after every batch. The streaming state is one row per genre."""

    name = "genre_stats_keeper"
    inputs = ("movies",)
    output_mode = "complete"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.figures = self.tables.snapshot("figures")

    def transform(self, movies: DataFrame) -> DataFrame:
        movie_count = count("*").alias("Total_Movie_Counts")
        last_fetched_at = F.max("fetched_at").alias("last_fetched_at")
        return (
            explode_genres(movies)
            .groupBy("genre_id")
            .agg(*summary_mean_columns(), movie_count, last_fetched_at)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.figures.write(batch_df.coalesce(1), batch_id)

    def result(self) -> DataFrame:
        return self.figures.read()


class ComposerRanker(StreamJob):
    """Writes the most mentioned composers per genre after every batch of soundtracks.

    Counts never decrease, so the new top composers must come from the previous ranking or the current batch.
    Only the buckets for the composers in the batch are read, and only once.
    """

    name = "composer_ranker"
    inputs = ("soundtracks_raw",)
    static_inputs = ("movies",)

    def __init__(self, warehouse: Warehouse, movies: DataFrame):
        super().__init__(warehouse)
        self.movies = movies.select("title", "genre_ids", title_key("title"))
        self.counts = self.tables.keyed(
            "counts", ["genre_id", "Composer"], bucket_by=["Composer"]
        )
        self.ranking = self.tables.snapshot("ranking")

    def transform(self, documents_df: DataFrame) -> DataFrame:
        return flatten_documents(documents_df).select("Movie_Title", "Artists")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = self.counts.key
        movies = prefilter_by_keys(
            self.movies, batch_df.select(title_key("Movie_Title")), "title_lower"
        ).drop("title_lower")
        candidates_df = checkpoint(count_composer_mentions(movies, batch_df))
        if self.counts.exists():
            stored_df = self.counts.read(
                broadcast_if_small(candidates_df.select(*key_cols))
            )
            # Avoid double counting: on a retry, the stored counts may already include this batch.
            counts_df = (
                stored_df
                if self.counts.next_number() > batch_id
                else stored_df.unionByName(candidates_df)
            )
            candidates_df = checkpoint(
                counts_df.groupBy(*key_cols).agg(F.sum("count").alias("count"))
            )
        self.counts.upsert(candidates_df, batch_id)

        if self.ranking.exists():
            combined_df = candidates_df.unionByName(self.ranking.read().drop("rank"))
            candidates_df = first_per_group(combined_df, key_cols, [desc("count")])
        self.ranking.write(rank_composers_by_mentions(candidates_df), batch_id)

    def result(self) -> DataFrame:
        return self.ranking.read()


def stream_genre_stats(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Stream the movies, incrementally updating the summary statistics per genre."""
    return GenreStatsAggregator(Warehouse(spark, out_dir)).replay(data_dir)


def stream_top_composers(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Stream the soundtracks, incrementally updating the top composers per genre."""
    return ComposerRanker(
        Warehouse(spark, out_dir), read_table(spark, data_dir, "movies")
    ).replay(data_dir)
