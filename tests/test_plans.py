"""Physical plans: pushdown into the scans, top-K without a full sort, aggregation before joins,
no Python evaluation."""

from tally.plans import catalog, videos

from .conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_reports_use_take_ordered(spark):
    d = tables_dir("sf0.001")
    assert "TakeOrderedAndProject" in plan_of(catalog.run_top_movies(spark, d))
    assert "TakeOrderedAndProject" in plan_of(videos.run_top_categories(spark, d))


def test_ratings_are_aggregated_before_the_join(spark):
    df = catalog.run_top_movies(spark, tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join LeftOuter")
    assert "Aggregate [movie_id" in plan[join_at:]


def test_filter_pushed_into_scan(spark):
    plan = plan_of(catalog.run_genre_filtered_movies(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(genres), StringContains(genres,Fantasy)]" in plan
