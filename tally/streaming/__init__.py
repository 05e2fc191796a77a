"""Reports kept current over streams of appended rows (Structured Streaming)."""

from tally.streaming.streams import (
    StreamRun,
    genre_counts_stream,
    hourly_rating_counts_stream,
    movie_mean_ratings_stream,
    top_categories_stream,
    video_snapshot_upsert_stream,
    watermarked_rating_counts_stream,
    weekday_totals_stream,
)

__all__ = [
    "StreamRun",
    "genre_counts_stream",
    "hourly_rating_counts_stream",
    "movie_mean_ratings_stream",
    "top_categories_stream",
    "video_snapshot_upsert_stream",
    "watermarked_rating_counts_stream",
    "weekday_totals_stream",
]
