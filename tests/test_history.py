"""Reports along time, and the clean catalog, on small rows made up for the tests."""

import datetime
import random

from pyspark.sql import functions as F

from tally.plans import catalog, history, videos

from .conftest import shuffled_rows, tables_dir

RATINGS = "user_id long, movie_id string, rating double, rated_at timestamp_ntz, loaded_at timestamp_ntz"


def at(minutes):
    return datetime.datetime(2021, 3, 28) + datetime.timedelta(minutes=minutes)


def known(rows):
    """Features by comparing all pairs; rows are distinct."""
    out = {}
    for row in rows:
        feature = []
        for k in (1, 0):
            past = [r[2] for r in rows if r is not row and r[k] == row[k] and r[4] < row[3]]
            feature += [len(past), sum(past) / len(past) if past else None]
        out[row] = tuple(feature)
    return out


def test_features_know_only_what_had_arrived(spark):
    numbers = random.Random(4)
    rows = {(numbers.randrange(4), numbers.choice(["9", "09", "7"]), numbers.choice([0.5, 3.0, 5.0, 10.0]), at(a), at(a + late))
            for a, late in ((numbers.randrange(0, 600, 20), numbers.choice([-40, 0, 20, 60, 3000])) for _ in range(150))}
    repeated = [*rows, *list(rows)[:20], (1, "9", None, at(0), at(1))]
    got = history.rating_history_features(spark.createDataFrame(repeated, RATINGS)).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == known(list(rows)) and len(got) == len(rows)


def test_a_later_row_changes_no_earlier_feature(spark):
    rows = [(1, "a", 4.0, at(0), at(5)), (2, "a", 2.0, at(10), at(11)), (1, "b", 1.0, at(30), at(31))]
    def features(rows):
        got = history.rating_history_features(spark.createDataFrame(rows, RATINGS)).collect()
        return {tuple(r)[:5]: tuple(r)[5:] for r in got}
    before, after = features(rows), features([*rows, (1, "a", 5.0, at(2), at(30))])
    assert before.items() <= after.items()


def test_no_task_sorts_all_ratings_of_a_hot_movie(spark):
    ratings = spark.range(5000).selectExpr(
        "id AS user_id", "'hot' AS movie_id", "4.0D AS rating", "timestamp_ntz'2021-01-01' + make_dt_interval(0, id) AS rated_at",
        "timestamp_ntz'2021-01-01' + make_dt_interval(0, id, 5) AS loaded_at")
    plan = history.known_before(ratings, "movie_id", "n", "mean")._jdf.queryExecution().toString()
    sorted_by = {line.split("hashpartitioning(")[1].split(",")[1].split("#")[0].strip()
                 for line in plan.splitlines() if "hashpartitioning(key" in line}
    assert "hour" in sorted_by
    got = history.known_before(ratings, "movie_id", "n", "mean")
    assert got.where(F.col("n") == F.col("user_id")).count() == 5000


def test_keys_cut_into_hours_give_the_same_features(spark):
    numbers = random.Random(5)
    rows = {(user, "a" if user % 3 else "b", 3.0, at(made), at(made + late)) for user, made, late in (
        (n, 20 * numbers.randrange(0, 60), numbers.choice([-90, 0, 20, 3000])) for n in range(200))}
    got = history.known_before(spark.createDataFrame(list(rows), RATINGS), "movie_id", "n", "mean", many=100).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == {row: feature[:2] for row, feature in known(list(rows)).items()}


def test_features_take_few_shuffles(spark):
    plan = history.rating_history_features(spark.createDataFrame([], RATINGS))._jdf.queryExecution().executedPlan().toString()
    lines = [line for line in plan.splitlines() if "Exchange hashpartitioning(key" in line and "asked" not in line]
    assert len(lines) <= 6, plan


def test_each_rating_is_shuffled_once_per_step(spark):
    rows = spark.range(3000).selectExpr(
        "id % 7 AS user_id", "string(id % 5) AS movie_id", "4.0D AS rating", "timestamp_ntz'2021-01-01' + make_dt_interval(0, id) AS rated_at",
        "timestamp_ntz'2021-01-01' + make_dt_interval(0, id, 5) AS loaded_at").coalesce(2)
    assert shuffled_rows(spark, lambda: history.rating_history_features(rows)) < 3.1 * 3000  # repeats, movies, users


def test_list_of_busy_keys_is_bounded(spark):
    plan = history.rating_history_features(spark.createDataFrame([], RATINGS))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("GlobalLimit 10000") == plan.count("AS busy") > 0


def test_missing_keys_and_times_in_keys_cut_into_hours(spark):
    numbers = random.Random(6)
    maybe = lambda value: value if numbers.random() < 0.8 else None
    rows = list({(n, maybe("a"), 3.0, maybe(at(9 * n)), maybe(at(9 * n + numbers.choice([-90, 0, 20, 300])))) for n in range(200)})
    ratings = spark.createDataFrame(rows, RATINGS)
    features = lambda **how: sorted(map(str, history.known_before(ratings, "movie_id", "n", "mean", **how).collect()))
    assert features(many=10) == features(many=10, listed=ratings.union(ratings)) == features() and len(features()) == 200


def test_category_views_follow_crawls(spark):
    d = lambda month, day=1: datetime.date(2021, month, day)
    rows = [("v1", "A", 10, d(1)), ("v1", "A", 15, d(1, 9)), ("v1", "A", 15, d(1, 9)), ("v1", "B", 40, d(3)),
            ("v2", "A", 7, d(2)), ("v2", None, 9, d(3, 2)), ("v3", None, 1, d(1)), ("v3", "A ", 2, d(5))]
    got = videos.category_views_over_time(spark.createDataFrame(rows, "video_id string, category string, views long, crawl_date date"))
    assert sorted(map(tuple, got.collect())) == [
        ("A", d(1), 1, 15, 1), ("A", d(2), 2, 22, 1), ("A ", d(5), 1, 2, 0),
        ("B", d(3), 1, 40, 0), ("B", d(4), 1, 40, 0), ("B", d(5), 1, 40, 0)]
    assert videos.category_views_over_time(spark.createDataFrame([], got.schema).selectExpr(
        "category AS video_id", "category", "views", "month AS crawl_date")).isEmpty()


def test_last_month_equals_current_totals(spark):
    listings = spark.read.parquet(f"{tables_dir('sf0.01')}/videos.parquet")
    grown = videos.category_views_over_time(listings)
    last = grown.where(F.col("month") == listings.agg(F.trunc(F.max("crawl_date"), "month")).first()[0])
    current = videos.category_view_totals(listings).select("category", "n_videos", "views")
    assert sorted(map(tuple, last.select("category", "n_videos", "views").collect())) == sorted(map(tuple, current.collect()))


def test_clean_catalog_settles_titles_and_spellings(spark, scratch):
    rows = [("1", " Up\t(2009) ", "Drama|drama | |Sci-Fi"), ("1", " Up\t(2009) ", "Drama|drama | |Sci-Fi"), ("1", "Up", "X"),
            ("2", "(1984)", "(no genres listed)"), ("3", "Ran (1985) (1986)", "sci-fi|DRAMA"), ("4", "Tie (19x4)", None),
            ("5", "a\nb (2000)", "sci-fi|Drama"), ("05", None, "É|é"), ("6", "　日本 (1999)　", "||")]
    table = catalog.catalog_table(spark, scratch + "/catalog")
    table.replace(spark.createDataFrame([("old",)], "movie_id string"))
    table.replace(catalog.clean_movie_catalog(spark.createDataFrame(rows, "movie_id string, title string, genres string")))
    assert {r.movie_id: tuple(r)[1:] for r in table.read().collect()} == {
        "1": ("Up", None, ["X"], 2), "2": ("", 1984, [], 1), "3": ("Ran (1985)", 1986, ["DRAMA", "sci-fi"], 1),
        "4": ("Tie (19x4)", None, [], 1), "5": ("a\nb", 2000, ["DRAMA", "sci-fi"], 1), "05": (None, None, ["É"], 1),
        "6": ("日本", 1999, [], 1)}
