"""Run a text job from the command line, for example with spark-submit:

    spark-submit --py-files tally.zip -m tally top-fantasy-movies /landing/movies_0001 /out/top --k 10

Jobs: genre-counts, genre-tuples, weekday-trips, weekday-trip-tuples, top-fantasy-movies,
top-video-categories. The input is one or more files or folders of text lines.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tally.plans import jobs
from tally.sources.lines import read_lines

JOBS = {
    "genre-counts": lambda lines, out, args: jobs.genre_count_job(lines, out, args.input),
    "genre-tuples": lambda lines, out, args: jobs.genre_tuple_count_job(lines, out, args.input),
    "weekday-trips": lambda lines, out, args: jobs.weekday_trip_job(lines, out, args.input),
    "weekday-trip-tuples": lambda lines, out, args: jobs.weekday_trip_tuple_job(lines, out, args.input),
    "top-fantasy-movies": lambda lines, out, args: jobs.top_fantasy_movie_job(
        lines, out, k=args.k, genre=args.genre, inputs=args.input),
    "top-video-categories": lambda lines, out, args: jobs.top_video_category_job(
        lines, out, k=args.k, inputs=args.input),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tally", description="Run a tally text job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", nargs="+", help="input files or folders")
    parser.add_argument("output", help="output folder")
    parser.add_argument("--k", type=int, default=10, help="how many rows the top-K jobs keep")
    parser.add_argument("--genre", default="Fantasy", help="genre word of the top movies job")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tally {args.job}").getOrCreate()
    try:
        JOBS[args.job](read_lines(spark, args.input), args.output, args)
    except ValueError as err:
        print(f"tally {args.job}: {err}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
