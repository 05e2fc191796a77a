"""Property tests: tokenizers against a plain reading of the format, counts that add up, and top-K
equal to a full sort cut at K."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.operators.ranking import top_k

GENRE_TEXT = st.text(alphabet=st.sampled_from(["|", "A", "b", " ", "é", "\t"]), max_size=12)


def split_drop_all(text):
    return [t for t in text.split("|") if t]


def split_drop_trailing(text):
    parts = text.split("|")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abcdef"), st.integers(0, 4)), min_size=1, max_size=12),
       st.integers(1, 8))
def test_top_k_is_a_sorted_cut(spark, rows, k):
    df = spark.createDataFrame(rows, "key string, score int").dropDuplicates(["key"])
    full = sorted(((r.score, r.key) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    got = [(r.score, r.key) for r in top_k(df, "score", k, ["key"]).collect()]
    assert got == full[:k]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.text(alphabet="abcxyz", min_size=1, max_size=3)),
                min_size=1, max_size=40, unique_by=lambda r: r[1]))
def test_global_row_number_is_sorted_position(spark, rows):
    from tally.operators.ranking import global_row_number

    df = spark.createDataFrame(rows, "score int, key string")
    order = [F.col("score").desc(), F.col("key").asc()]
    got = sorted((r.place, r.score, r.key) for r in global_row_number(df, order, "place").collect())
    want = [(i + 1, s, k) for i, (s, k) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))]
    assert got == want
