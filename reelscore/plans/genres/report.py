"""Genre dashboard outputs: report tables for all genres, or labels and JSON records for a single genre."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
)

from reelscore.concurrency import run_concurrently
from reelscore.functions.dates import release_year
from reelscore.functions.numbers import format_fixed_point
from reelscore.plans.genres.names import (
    find_genre_id,
    get_listed_genre_ids,
    get_distinct_genre_names,
    resolve_genre_names,
)
from reelscore.plans.genres.soundtracks import (
    count_composer_mentions,
    rank_composers_by_mentions,
    count_mentions_from_titles,
    compute_track_averages_from_titles,
    compute_track_averages,
)
from reelscore.plans.genres.stats import summarize_genres
from reelscore.plans.genres.timeline import (
    TOTAL_AGGREGATES,
    build_chart_series,
    compute_yearly_means,
    aggregate_yearly_totals,
)
from reelscore.plans.genres.top_movies import (
    select_top_movies,
    build_candidate_pool,
    fit_top_movies,
)
from reelscore.plans.relations import explode_genres, count_movies_by_title_genre
from reelscore.plans.stores import (
    read_current_soundtracks,
    read_current_table,
    read_current_tables,
)
from reelscore.scratch import checkpoint, stage
from reelscore.sources.inputs import DataDir
from reelscore.sources.jsonlines import export_json_lines
from reelscore.sources.tables import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_GENRE = "Adventure"
# Displayed when the correlation is undefined.
NO_VARIANCE_MESSAGE = "Not enough variance to compute."


def aggregate_genre_year_totals(movies: DataFrame) -> DataFrame:
    """Aggregate sums and counts by genre, year and ``dated`` flag, for use by both the stats and the timeline."""
    aggregates = {
        **TOTAL_AGGREGATES,
        "votes_sum": "sum(double(vote_count))",
        "votes_count": "count(vote_count)",
    }
    with_year = movies.withColumns(
        {"release_year": release_year(), "dated": isnotnull("release_date")}
    )
    grouped = explode_genres(with_year).groupBy("genre_id", "release_year", "dated")
    return grouped.agg(
        *(expr(aggregate).alias(name) for name, aggregate in aggregates.items())
    )


def compute_stats_from_totals(totals: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute the same result as ``summarize_genres`` from the output of ``aggregate_genre_year_totals``."""
    metrics = {
        "Movie_Avg_Rating": "rating",
        "Movie_Avg_VoteCount": "votes",
        "Movie_Avg_Popularity": "popularity",
    }
    return (
        totals.unionByName(get_listed_genre_ids(genres), allowMissingColumns=True)
        .groupBy("genre_id")
        .agg(
            *(
                expr(f"try_divide(sum({metric}_sum), sum({metric}_count)) AS {name}")
                for name, metric in metrics.items()
            ),
            expr("coalesce(sum(movie_count), 0) AS Total_Movie_Counts"),
        )
    )


def write_report(
    movies: DataFrame, soundtracks: DataFrame, genres: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the six dashboard tables, keyed by genre id, and their summary under ``report/``; return the summary.

    Soundtracks are scanned once and movies three times: for the totals, the title counts and the candidate pool.
    """
    spark = warehouse.spark
    totals, title_counts, candidates, staged_soundtracks = run_concurrently(
        spark,
        lambda: checkpoint(aggregate_genre_year_totals(movies)),
        lambda: checkpoint(count_movies_by_title_genre(movies)),
        lambda: checkpoint(build_candidate_pool(movies)),
        lambda: stage(soundtracks),
    )
    tables = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        tables[name] = warehouse.snapshot(f"report/{name}").write(df)
        return tables[name]

    run_concurrently(
        spark,
        lambda: publish(
            "fit",
            fit_top_movies(
                publish("top_movies", select_top_movies(candidates, staged_soundtracks))
            ),
        ),
        lambda: publish(
            "composers",
            rank_composers_by_mentions(
                count_mentions_from_titles(title_counts, staged_soundtracks)
            ),
        ),
        lambda: publish(
            "track_average",
            compute_track_averages_from_titles(
                title_counts, staged_soundtracks, genres
            ),
        ),
        lambda: publish("stats", compute_stats_from_totals(totals, genres)),
        lambda: publish("timeline", compute_yearly_means(totals.filter("dated"))),
    )
    return publish("summary", summarize_report(genres, tables))


def summarize_report(genres: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per genre name with the key metrics from each report table."""
    year_counts = (
        tables["timeline"]
        .groupBy("genre_id")
        .agg(count("release_year").alias("timeline_years"))
    )
    top_by_genre = tables["top_movies"].groupBy("genre_id")
    metric_dfs = [
        tables["stats"],
        year_counts,
        top_by_genre.agg(
            count("*").alias("top_movie_count"),
            min_by("Movie_Title", "rank").alias("top_movie"),
        ),
        tables["fit"].select("genre_id", "correlation"),
        tables["track_average"].select("genre_id", "avg_tracks"),
        tables["composers"]
        .filter("rank = 1")
        .selectExpr("genre_id", "Composer AS top_composer"),
    ]
    summary = resolve_genre_names(genres, get_distinct_genre_names(genres))
    for metric_df in metric_dfs:
        summary = summary.join(metric_df, "genre_id", "left")
    summary = summary.fillna(0, ["timeline_years", "top_movie_count"])
    return summary.select(
        col("name").alias("genre_name"), *summary.drop("name").columns
    )


def format_summary_labels() -> dict[str, Column]:
    """Map each display label to its formatted genre statistic. Null means stay null."""
    return {
        "Avg Rating": format_fixed_point("Movie_Avg_Rating", 2),
        "Avg Vote Count": format_fixed_point("Movie_Avg_VoteCount", 0),
        "Avg Popularity": format_fixed_point("Movie_Avg_Popularity", 2),
        "Total Movies": col("Total_Movie_Counts").cast("string"),
    }


def unpivot_labels(metrics: DataFrame, labels: Mapping[str, Column]) -> DataFrame:
    """Unpivot the metrics into one (``genre_id``, ``label``, ``value``) row per genre and label."""
    return metrics.unpivot(
        "genre_id",
        [value.alias(label) for label, value in labels.items()],
        "label",
        "value",
    )


def build_dashboard_labels(
    stats: DataFrame, fit: DataFrame, track_averages: DataFrame
) -> DataFrame:
    """Build the dashboard's formatted metrics, omitting those for which a genre has no top movies or tracks."""
    correlation = coalesce(
        format_fixed_point("correlation", 3), lit(NO_VARIANCE_MESSAGE)
    )
    track_count = concat(format_fixed_point("avg_tracks", 2), lit(" tracks"))
    return (
        unpivot_labels(stats, format_summary_labels())
        .unionByName(unpivot_labels(fit, {"Correlation Coefficient": correlation}))
        .unionByName(
            unpivot_labels(
                track_averages.filter("avg_tracks != 0"),
                {"Average Track Count": track_count},
            )
        )
    )


def genre_report(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write every dashboard table for all genres in one run, and return one summary row per genre name."""
    warehouse = Warehouse(spark, out_dir)
    movies, genres = read_current_tables(warehouse, data_dir, "movies", "genres")
    return write_report(
        movies, read_current_soundtracks(warehouse, data_dir), genres, warehouse
    )


def export_timeline_records(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Export every genre's timeline as JSON Lines, and return the records read back from the export."""
    warehouse = Warehouse(spark, out_dir)
    timeline = compute_yearly_means(
        aggregate_yearly_totals(read_current_table(warehouse, data_dir, "movies"))
    )
    return export_json_lines(timeline, warehouse, "timeline_records").read()


def genre_dashboard(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    genre_name: str = DEFAULT_GENRE,
) -> DataFrame:
    """Return the formatted metrics for the named genre, and export its charts and lists as JSON.

    An unknown genre name logs a warning and returns an empty DataFrame.
    """
    warehouse = Warehouse(spark, out_dir)
    movies, genres = read_current_tables(warehouse, data_dir, "movies", "genres")
    genre_id = find_genre_id(genres, genre_name)
    if genre_id is None:
        logger.warning("genre %r not found", genre_name)
        return spark.createDataFrame([], "genre_id int, label string, value string")

    soundtracks = read_current_soundtracks(warehouse, data_dir)

    def export(name: str, df: DataFrame) -> DataFrame:
        return export_json_lines(df, warehouse, f"dashboard/{genre_id}/{name}").read()

    top_movies_df, *_ = run_concurrently(
        spark,
        lambda: export(
            "top_movies",
            select_top_movies(build_candidate_pool(movies, genre_id), soundtracks),
        ),
        lambda: export(
            "timeline_series",
            build_chart_series(
                compute_yearly_means(aggregate_yearly_totals(movies, genre_id))
            ),
        ),
        lambda: export(
            "top_composers",
            rank_composers_by_mentions(
                count_composer_mentions(movies, soundtracks, genre_id)
            ),
        ),
    )
    stats = summarize_genres(movies, genres, genre_id)
    return build_dashboard_labels(
        stats,
        fit_top_movies(top_movies_df),
        compute_track_averages(movies, soundtracks, genres, genre_id),
    )
