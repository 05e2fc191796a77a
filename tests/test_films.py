"""Films listed under several ids, on small catalogs made up for the tests."""

import re

from tally.plans import films

from .conftest import tables_dir


def test_ids_of_one_film_are_merged(spark, scratch):
    movies = [("9", "Up (2009)"), ("10", " UP  (2009) "), ("10", "Over (2010)"), ("7", "over(2010)"), ("8", "Up (2008)"),
              ("1", "(1999)"), ("2", " (1999)"), ("3", None), ("4", "Up"), ("5", "The\tBig\n Day (1950)"), ("6", "the big day (1950)"),
              ("6", "the big day (1950)"), ("a", "É (1950)"), ("b", "E (1950)")]
    ratings = [("9", 4.0), ("9", 4.0), ("7", 1.0), ("10", None), ("09", 5.0), ("b", 2.0)]
    got = films.merge_duplicate_movies(
        spark.createDataFrame(movies, "movie_id string, title string"),
        spark.createDataFrame(ratings, "movie_id string, rating double"), scratch + "/kept")
    alone = {i: ([i], 0, 0.0) for i in ("1", "2", "3", "4", "8", "a")}
    assert {r.movie_id: tuple(r)[1:] for r in got.collect()} == alone | {
        "10": (["10", "7", "9"], 3, 3.0), "5": (["5", "6"], 0, 0.0), "b": (["b"], 1, 2.0)}
    assert {tuple(r) for r in spark.read.parquet(scratch + "/kept").collect()} == {
        ("10", "10"), ("7", "10"), ("9", "10"), ("5", "5"), ("6", "5")}


def test_every_catalog_id_is_in_one_film(spark, scratch):
    movies = spark.read.parquet(f"{tables_dir('odd')}/movies.parquet")
    label = {r.movie_id: r.movie_id for r in movies.collect()}
    named = {}
    for r in movies.collect():
        found = re.fullmatch(r"(?s)(.*?)\s*\(([0-9]{4})\)", (r.title or "").strip())
        if found and found[1]:
            named.setdefault((re.sub(r"\s+", " ", found[1]).lower(), found[2]), set()).add(r.movie_id)
    for _ in range(10):
        for ids in named.values():
            least = min(label[i] for i in ids)
            label |= {i: least for i in ids}
    assert {r.movie_id: r.film_id for r in films.same_films(movies).collect()} == label
