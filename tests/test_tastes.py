"""Movie scores free of users' leanings, against least squares on the whole matrix."""

import numpy as np
import pytest

from tally.operators import offsets
from tally.plans import tastes

from .conftest import duck_for, shuffled_rows, tables_dir


def solved(rows: list[tuple[int, str, float]], penalty: float = 5.0) -> dict[str, float]:
    users, movies = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    a = np.zeros((len(rows), len(users) + len(movies)))
    for i, (u, m, _) in enumerate(rows):
        a[i, users.index(u)] = a[i, len(users) + movies.index(m)] = 1
    values = np.array([r[2] for r in rows])
    found = np.linalg.solve(a.T @ a + penalty * np.eye(a.shape[1]), a.T @ (values - values.mean()))
    return dict(zip(movies, values.mean() + found[len(users):]))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_scores_match_least_squares(spark, data):
    rows = duck_for(data).execute(f"SELECT user_id, movie_id, rating FROM ({tastes.LATEST_RATINGS_SQL}) "
                                  "WHERE rating BETWEEN 0.5 AND 5").fetchall()
    want = solved(rows)
    got = {r.movie_id: r.score for r in tastes.run_adjusted_movie_scores(spark, tables_dir(data)).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[m] - want[m]) for m in want) < 1e-8


def test_strict_users_do_not_lower_a_score(spark):
    # Made up: users 0 to 29 give 2 stars to everything, users 30 to 59 give 4, and each half has a movie of its own.
    rows = [(u, m, 2.0 if u < 30 else 4.0) for u in range(60) for m in [*"abcdefghijklmnopqrst", "strict" if u < 30 else "lenient"]]
    table = spark.createDataFrame([(*r, 0) for r in rows], "user_id long, movie_id string, rating double, at int").selectExpr(
        "user_id", "movie_id", "rating", "timestamp'2024-01-01' AS rated_at", "timestamp'2024-01-01' AS loaded_at")
    got = {r.movie_id: r for r in tastes.adjusted_movie_scores(table.union(table)).collect()}
    assert (got["strict"].avg_rating, got["lenient"].avg_rating, got["strict"].n_ratings) == (2.0, 4.0, 30)
    assert abs(got["lenient"].score - got["strict"].score) < 0.5
    assert tastes.adjusted_movie_scores(table.limit(0)).isEmpty()


def test_fitting_steps_shuffle_only_sums(spark, monkeypatch):
    plans, solved = [], offsets._solved

    def watched(rows, by_user, by_item, *rest):
        for pairs, key in ((by_user, "user"), (by_item, "item")):
            assert pairs.count() == 45  # fills the cache, whose partitions the plan then knows
            plans.append(pairs.groupBy(key).count()._jdf.queryExecution().executedPlan().toString())
        return solved(rows, by_user, by_item, *rest)

    monkeypatch.setattr(offsets, "_solved", watched)
    rows = spark.createDataFrame([(u, i, float(u * i % 3)) for u in range(9) for i in range(5)], "user long, item long, value double")
    assert offsets.item_offsets(rows, 5.0).count() == 5
    assert len(plans) == 2 and not any("ENSURE_REQUIREMENTS" in plan for plan in plans)


def rated(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id string, rating double, day int").selectExpr(
        "user_id", "movie_id", "rating", "timestamp'2024-01-01' + make_interval(0, 0, 0, day) AS rated_at",
        "timestamp'2024-01-02' + make_interval(0, 0, 0, day) AS loaded_at")


def catalog(spark, n):
    return spark.createDataFrame([(str(m), f"Film {m}", ["Drama|War", "War||War", "", None, "Drama|Crime"][m % 5]) for m in range(n)],
                                 "movie_id string, title string, genres string")


def test_tastes_of_very_active_users_follow_the_same_rules(spark):
    # User 0 and the rows without a user come more than 100 times; ratings are repeated, corrected and out of range.
    users = [*[0] * 4, *[None] * 3, *range(1, 7)]
    rows = [(u, None if i % 41 == 0 else str(i * 7 % 45), [4.5, 3.0, None, 1.0, 9.0, 2.5][i % 6], i % 3)
            for i, u in enumerate(users * 40)]
    ratings, movies = rated(spark, rows + rows[:50]), catalog(spark, 40)
    tastes_of = lambda **how: sorted(map(str, tastes.user_genre_tastes(movies, ratings, min_ratings=2, **how).collect()))
    got = tastes_of()
    assert got == tastes_of(many=100) == tastes_of(many=0)
    assert {"user_id=None", "user_id=0", "user_id=6"} <= {row[4:].split(",")[0] for row in got}


def test_tastes_shuffle_each_rating_once(spark):
    n_ratings = spark.read.parquet(f"{tables_dir('sf0.1')}/ratings.parquet").count()
    assert shuffled_rows(spark, lambda: tastes.run_user_genre_tastes(spark, tables_dir("sf0.1"))) < 1.2 * n_ratings
