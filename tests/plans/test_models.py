"""Validate the models against exact solutions or held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from reelscore.plans.models.album_formats import assign_formats, cluster_albums
from reelscore.plans.models.album_popularity import predict_album_popularity
from reelscore.plans.models.bootstrap import (
    bootstrap_genre_slope,
    compute_slope_intervals,
)
from reelscore.plans.models.composer_genres import recommend_composer_genres
from reelscore.plans.models.movie_genre import predict_movie_genre
from reelscore.plans.models.regression import popularity_regression, regress_scores
from reelscore.plans.models.release_forecast import (
    forecast_genre_releases,
    forecast_releases,
)
from reelscore.plans.models.search_hits import classify_search_hits
from reelscore.plans.relations import read_movies_and_soundtracks
from reelscore.sources.inputs import read_table
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    query_duckdb,
    read_records,
    to_sorted_rows,
)


@pytest.fixture
def data(data_root) -> str:
    return str(data_root / "sf0.1")


def read_quality_metrics(warehouse, model_name):
    return warehouse.snapshot(f"{model_name}/quality").read().first()


def test_regression_equals_least_squares(spark, data):
    points_sql = """SELECT 1.0::DOUBLE, vote_average, ln(1 + vote_count), ln(1 + popularity), release_year - 2000, score
                FROM films JOIN title_scores USING (title_lower)"""
    samples = query_duckdb(data, points_sql).drop_null().to_pandas().to_numpy(float)
    coefficients, (residual,), *_ = np.linalg.lstsq(samples[:, :-1], samples[:, -1])
    r_squared = float(1 - residual / (len(samples) * samples[:, -1].var()))
    terms = ["intercept", "rating", "log_votes", "log_popularity", "year"]
    expected = [
        (term, value, len(samples), r_squared)
        for term, value in zip(terms, coefficients.tolist(), strict=True)
    ]
    assert_same_rows(popularity_regression(spark, data), expected)


@pytest.mark.parametrize(
    "popularity", ["0.1D", "double(vote_count)"], ids=["constant", "collinear"]
)
def test_regression_without_unique_solution_returns_no_rows(spark, data, popularity):
    movies, soundtracks = read_movies_and_soundtracks(spark, data)
    assert regress_scores(
        movies.withColumn("popularity", expr(popularity)), soundtracks
    ).isEmpty()


def test_bootstrap_intervals_match_robust_standard_error_and_are_deterministic(
    spark, data
):
    points_sql = """SELECT genre_id, list([vote_average, score]) FROM genre_films JOIN title_scores USING (title_lower)
                WHERE vote_average IS NOT NULL AND score IS NOT NULL
                GROUP BY genre_id HAVING count(DISTINCT vote_average) > 1"""
    points_by_genre = {
        genre_id: np.array(pairs).T
        for genre_id, pairs in to_sorted_rows(query_duckdb(data, points_sql))
    }
    intervals = to_sorted_rows(bootstrap_genre_slope(spark, data))
    assert {row[0] for row in intervals} == set(points_by_genre)
    for genre_id, count, slope, low, high in intervals:
        x, y = points_by_genre[genre_id] - points_by_genre[genre_id].mean(
            axis=1, keepdims=True
        )
        assert (count, slope) == (len(x), pytest.approx(x @ y / (x @ x)))
        std_error = np.linalg.norm(x * (y - slope * x)) / (x @ x)
        if count >= 500:
            assert (low, high) == pytest.approx(
                (slope - 1.96 * std_error, slope + 1.96 * std_error),
                abs=0.4 * std_error,
            )
    movies, soundtracks = read_movies_and_soundtracks(spark, data)
    assert_same_rows(
        compute_slope_intervals(movies.repartition(5), soundtracks), intervals
    )


def test_popularity_model_beats_mean_baseline_on_unseen_titles(
    spark, data, out_dir, warehouse
):
    movies = predict_album_popularity(spark, data, out_dir).toPandas()
    assert (
        len(movies) == len(read_records(data, "movies"))
        and movies["predicted"].between(0, 100).all()
    )
    unique_title_ids = query_duckdb(
        data, "SELECT min(movie_id) FROM films GROUP BY title_lower HAVING count(*) = 1"
    ).column(0)
    test_set = movies[
        movies["held_out"] & movies["movie_id"].isin(unique_title_ids.to_pylist())
    ].dropna()
    baseline = movies.loc[~movies["held_out"], "score"].mean()
    assert np.linalg.norm(
        test_set["score"] - test_set["predicted"]
    ) < 0.93 * np.linalg.norm(test_set["score"] - baseline)
    metrics = read_quality_metrics(warehouse, "album_popularity")
    assert metrics.rmse < metrics.baseline_rmse


def test_popularity_model_is_deterministic_and_does_not_leak_held_out_scores(
    spark, make_data
):
    def predict(held_out_score):
        movies = [
            {
                "movie_id": n,
                "title": f"t{n}",
                "vote_average": n % 7.0,
                "genre_ids": [n % 3],
            }
            for n in range(40)
        ]
        albums = [
            (
                f"a{n}",
                f"t{n}",
                None,
                {"popularity": n if n % 5 else held_out_score},
                None,
            )
            for n in range(40)
        ]
        data = make_data(movies=movies, soundtracks_raw=albums)
        return to_sorted_rows(
            predict_album_popularity(spark, data, genre_slots=16).drop("score")
        )

    assert predict(0) == predict(100)


def test_hit_has_verdict_only_if_labels_are_unanimous(spark, make_data):
    labels_by_seq = {
        1: [True, True],
        2: [True, False],
        3: [False, None],
        4: [None],
        6: [True, True, False],
        7: [],
    }
    labels = [
        (seq, verdict)
        for seq, verdicts in labels_by_seq.items()
        for verdict in verdicts
    ]
    data = make_data(
        movie_albums=[(seq, "Film", None, at()) for seq in labels_by_seq],
        hit_labels=labels,
    )
    verdicts = dict(
        to_sorted_rows(classify_search_hits(spark, data).select("seq", "verdict"))
    )
    assert verdicts == {1: True, 2: None, 3: False, 4: None, 6: None, 7: None}


def test_hit_classifier_has_high_auc_on_held_out_labels(
    spark, data, out_dir, warehouse
):
    hits = classify_search_hits(spark, data, out_dir).toPandas()
    assert (
        len(hits) == len(read_records(data, "movie_albums"))
        and hits["probability"].between(0, 1).all()
    )
    negatives, positives = (
        group.to_numpy()
        for _, group in hits[hits["held_out"]].groupby("verdict")["probability"]
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc > 0.88
    assert read_quality_metrics(
        warehouse, "hit_classifier"
    ).area_under_roc == pytest.approx(auc, abs=0.005)


def test_hit_classifier_does_not_leak_held_out_labels(spark, data_root, make_data):
    tables = {
        name: read_records(data_root / "sf0.001", name)
        for name in ("movie_albums", "album_catalog")
    }
    labels = [
        tuple(label.values())
        for label in read_records(data_root / "sf0.001", "hit_labels")
    ]
    flipped = [
        (seq, not verdict if seq % 5 == 0 else verdict) for seq, verdict in labels
    ]
    before, after = (
        classify_search_hits(spark, make_data(**tables, hit_labels=rows))
        for rows in (labels, flipped)
    )
    assert to_sorted_rows(before) != to_sorted_rows(after)
    assert_same_rows(before.drop("verdict"), after.drop("verdict"))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_genre_classifier_accuracy_on_held_out_movies(
    spark, data_root, out_dir, warehouse, scale
):
    genres = {
        movie["movie_id"]: movie["genre_ids"]
        for movie in read_records(data_root / scale, "movies")
    }
    predictions = to_sorted_rows(
        predict_movie_genre(spark, str(data_root / scale), out_dir)
    )
    assert len(predictions) == len(genres) and all(
        row[3] is not None for row in predictions
    )
    accuracy = np.mean(
        [
            predicted in genres[id_]
            for id_, has_genre, held_out, predicted in predictions
            if has_genre and held_out
        ]
    )
    assert accuracy > 0.6
    assert read_quality_metrics(warehouse, "movie_genre").share_right == pytest.approx(
        accuracy
    )


def test_genre_classifier_ignores_case_and_held_out_labels(spark, make_data):
    movies = {
        1: ("Ghost", [24]),
        2: ("Kiss", [-1]),
        3: ("Kiss", [-1]),
        4: ("ghost", [24]),
        6: ("Love", [-1]),
    }
    movies |= {5: ("GHOST", [99]), 10: (None, [99]), 7: ("KISS!", [None])}
    rows = [
        {"movie_id": id_, "title": title, "genre_ids": ids}
        for id_, (title, ids) in movies.items()
    ]
    predicted = {
        row[0]: row[3]
        for row in to_sorted_rows(predict_movie_genre(spark, make_data(movies=rows)))
    }
    assert (predicted[5], predicted[7], predicted[10]) == (24, -1, -1)


def test_genre_classifier_supports_many_classes(spark, make_data):
    movies = [
        {"movie_id": n, "title": f"Word{n // 5}", "genre_ids": [n // 5]}
        for n in range(600)
    ]
    predicted = to_sorted_rows(predict_movie_genre(spark, make_data(movies=movies)))
    assert {row[0]: row[3] for row in predicted} == {n: n // 5 for n in range(600)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_album_clusters_are_compact_and_deterministic(
    spark, data_root, out_dir, warehouse, scale
):
    result = cluster_albums(spark, str(data_root / scale), out_dir)
    albums = result.toPandas()
    points = np.log(albums[["timed_tracks", "mean_duration_ms"]].to_numpy())
    points, labels = (points - points.mean(axis=0)) / points.std(axis=0), albums[
        "cluster"
    ].to_numpy()
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert ((points - centroids[labels]) ** 2).sum() < 0.21 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.98
    saved_clusters = to_sorted_rows(warehouse.snapshot("album_formats").read())
    assert [row[1] for row in saved_clusters] == np.bincount(labels).tolist()
    assert np.allclose([row[2] for row in saved_clusters], centroids, atol=1e-6)
    catalog = read_table(spark, str(data_root / scale), "album_catalog")
    assert_same_rows(assign_formats(catalog.repartition(3)).drop("point"), result)


def test_identical_albums_share_one_cluster(spark):
    albums = [
        {"id": str(n), "tracks": {"items": [{"duration_ms": 1000}, None]}}
        for n in range(3)
    ]
    assert (
        assign_formats(make_df(spark, "album_catalog", albums))
        .select("cluster")
        .distinct()
        .count()
        == 1
    )


def test_recommendations_exclude_known_genres_and_recover_held_out_genres(
    spark, data, out_dir, warehouse
):
    interactions_sql = """SELECT composer, genre_id, bool_and(movie_id % 5 = 0)
               FROM composer_credits JOIN genre_films USING (movie_id)
               WHERE composer <> 'Various Artists' GROUP BY ALL"""
    known, held_out, recommended = {}, {}, {}
    for composer, genre_id, is_held_out in to_sorted_rows(
        query_duckdb(data, interactions_sql)
    ):
        (held_out if is_held_out else known).setdefault(composer, set()).add(genre_id)
    for composer, _, genre_id in to_sorted_rows(
        recommend_composer_genres(spark, data, out_dir)
    ):
        recommended.setdefault(composer, set()).add(genre_id)

    all_genres = set().union(*known.values())
    assert recommended.keys() <= known.keys()
    for composer, genres in known.items():
        top_genres = recommended.get(composer, set())
        assert top_genres <= all_genres - genres and len(top_genres) == min(
            3, len(all_genres - genres)
        )
    hit_rate = np.mean(
        [
            bool(held_out[composer] & recommended.get(composer, set()))
            for composer in known.keys() & held_out
        ]
    )
    assert hit_rate > 0.55
    assert read_quality_metrics(
        warehouse, "composer_genres"
    ).share_found == pytest.approx(hit_rate)


def test_forecast_is_accurate_and_does_not_leak_future_data(spark, data):
    result = forecast_genre_releases(spark, data)
    forecasts = result.toPandas()
    assert (
        forecasts.groupby("genre_id")["release_year"]
        .agg(set)
        .eq({2020, 2021, 2022, 2023, 2024})
        .all()
    )
    assert (
        forecasts["forecast_count"] - forecasts["actual_count"]
    ).abs().sum() < 0.2 * forecasts["actual_count"].sum()
    actuals_sql = "SELECT genre_id, release_year, count(*) FROM genre_films WHERE release_year // 5 = 404 GROUP BY ALL"
    assert_same_rows(
        result.where("actual_count > 0").drop("forecast_count"),
        query_duckdb(data, actuals_sql),
    )
    training_movies = read_table(spark, data, "movies").where("release_date < '2020'")
    assert_same_rows(
        forecast_releases(training_movies).drop("actual_count"),
        result.drop("actual_count"),
    )
