"""Reusable table operators. Each takes and returns DataFrames and stays lazy."""
from tally.operators.joins import join_ratings
from tally.operators.latest import latest_per_key, one_movie_per_id
from tally.operators.ranking import (
    check_k,
    global_row_number,
    ranked_top_k,
    sort_by_key,
    sort_by_score,
    top_k,
    top_k_per_group,
)
from tally.operators.snapshots import SnapshotTable

__all__ = [
    "SnapshotTable",
    "check_k",
    "global_row_number",
    "join_ratings",
    "latest_per_key",
    "one_movie_per_id",
    "ranked_top_k",
    "sort_by_key",
    "sort_by_score",
    "top_k",
    "top_k_per_group",
]
