"""Typed tables filled from landed folders, each folder whole, once, and only if all of its lines are valid.

The four tables only grow. A load writes its rows into folders of its own, and then records the landed folders they are
from in a log, as a single file. Readers take what the log names, so the rows of a load that broke off never show, and
the next load takes the same landed folders again. Loads into one place must not overlap in time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.snapshots import SnapshotTable
from tally.plans.feeds import (
    checked_lines, load_movie_lines, load_rating_lines, load_trip_lines, load_video_lines, parent_folder,
)
from tally.sources.tables import read_table, work_dir

_LOADERS = {
    "movies": load_movie_lines, "ratings": load_rating_lines, "trips": load_trip_lines, "videos": load_video_lines,
}
_LOG_SCHEMA = "folder string, load string"


class LandingTables:
    """The tables ``movies``, ``ratings``, ``trips`` and ``videos`` under ``root``, and the lines held back."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._held_back = SnapshotTable(spark, f"{self.root}/held-back", ["path", "line_no"], [])

    def log(self) -> DataFrame:
        """``(folder, load)``: which landed folders are in the tables, and the load that brought them."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def _path(self, table: str, load: str) -> str:
        return f"{self.root}/{table}/{load}"

    def read(self, table: str) -> DataFrame:
        """All rows of one of the four tables; fails before the first load."""
        loads = [r["load"] for r in self.log().select("load").distinct().collect()]
        if not loads:
            raise ValueError(f"nothing has been loaded into {self.root}")
        return self.spark.read.parquet(*[self._path(table, load) for load in sorted(loads)])

    def held_back(self) -> DataFrame | None:
        """``(path, line_no, value)`` of the invalid lines that the latest load met; None before the first."""
        return self._held_back.read()

    def load(self, feed_lines: DataFrame) -> DataFrame:
        """Load every clean folder that is not in the tables yet, and report on all folders.

        The report has ``(folder, files, lines, bad_lines, loaded)``, one row per folder with lines of a known format.
        Folders with an invalid line are held back whole and taken once they have been repaired. What lands later in a
        folder that was loaded is not added.
        """
        checked = checked_lines(feed_lines).withColumn("folder", parent_folder())
        report = checked.groupBy("folder").agg(
            F.count_distinct("path").alias("files"), F.count(F.lit(1)).alias("lines"),
            F.count_if(~F.col("is_valid")).alias("bad_lines"),
        ).withColumn("loaded", F.col("bad_lines") == 0).checkpoint()
        self._held_back.replace(checked.where(~F.col("is_valid")).select("path", "line_no", "value"))
        fresh = report.where("loaded").select("folder").join(self.log(), "folder", "left_anti").checkpoint()
        if not fresh.isEmpty():
            load = uuid.uuid4().hex
            lines = feed_lines.join(fresh, parent_folder() == F.col("folder"), "left_semi")
            for table, parsed in _LOADERS.items():
                parsed(lines).write.parquet(self._path(table, load))
            # One file appears whole or not at all, and with it the load.
            fresh.withColumn("load", F.lit(load)).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return report


def run_landing_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed folders of a tables folder into fresh tables and report on each."""
    return LandingTables(spark, work_dir(spark, "landing-tables")).load(read_table(spark, tables_dir, "feed_lines"))
