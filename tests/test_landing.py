"""Exported trip feeds and loads of landed folders: round trips, restarts and repairs."""

import datetime
import os

import pytest

from tally.operators.snapshots import SnapshotTable
from tally.plans import  landing


# Landed lines made up for the tests; one folder is broken on purpose.
LINES = [
    ("l/movies_1/movies.dat", ["1::A::X|Y", "1::A::X|Y", "2::B::Z"]), ("l/movies_1/ratings.dat", ["7::1::4.5::100"]),
    ("l/movies_1/notes.md", ["ignored"]), ("l/trips_1/trips.csv", ["B1,1/2/2021,3,4"]),
    ("l/trips_10/trips.csv", ["B2,1/2/2021,3,4", "broken", "B2,2/30/2021,1,1"]),
    ("l/trips_10/more.csv", ["B3,1/2/2021,3,4"]), ("l/videos_1/0.txt", ["v|u|1|c|2|3|4.5|6|7|r1|r2"]), ("l/other/x.bin", ["?"]),
]


def landed(spark, files):
    rows = [(path, n, value) for path, values in files for n, value in enumerate(values, 1)]
    return spark.createDataFrame(rows, "path string, line_no long, value string")


def contents(tables):
    return {name: sorted((r.path, r.line_no) for r in tables.read(name).collect()) for name in landing._LOADERS}


def test_folders_load_whole_once_and_after_repair(spark, scratch):
    tables = landing.LandingTables(spark, scratch + "/tables")
    report = {r.folder: tuple(r)[1:] for r in tables.load(landed(spark, LINES)).collect()}
    assert report == {"l/movies_1": (2, 4, 0, True), "l/trips_1": (1, 1, 0, True), "l/trips_10": (2, 4, 2, False),
                      "l/videos_1": (1, 1, 0, True)}
    first = contents(tables)
    assert first["trips"] == [("l/trips_1/trips.csv", 1)] and len(first["movies"]) == 3
    assert {(r.path, r.line_no, r.value) for r in tables.held_back().collect()} == {
        ("l/trips_10/trips.csv", 2, "broken"), ("l/trips_10/trips.csv", 3, "B2,2/30/2021,1,1")}
    assert {r.folder: tuple(r)[1:] for r in tables.load(landed(spark, LINES)).collect()} == report
    assert contents(tables) == first
    repaired = [(path, values[:1] if path == "l/trips_10/trips.csv" else values) for path, values in LINES]
    assert all(r.loaded for r in tables.load(landed(spark, repaired)).collect())
    assert contents(tables) == first | {"trips": [
        ("l/trips_1/trips.csv", 1), ("l/trips_10/more.csv", 1), ("l/trips_10/trips.csv", 1)]}
    assert tables.held_back().isEmpty()


@pytest.mark.parametrize("breaks_at", ["movies", "videos"])
def test_a_load_that_broke_off_is_taken_again(spark, scratch, monkeypatch, breaks_at):
    def broken(lines):
        raise RuntimeError("executor lost")

    tables = landing.LandingTables(spark, scratch + "/tables")
    with monkeypatch.context() as patch:
        patch.setitem(landing._LOADERS, breaks_at, broken)
        with pytest.raises(RuntimeError):
            tables.load(landed(spark, LINES))
    assert tables.log().isEmpty()
    tables.load(landed(spark, LINES))
    assert [len(rows) for rows in contents(tables).values()] == [3, 1, 1, 1]


def test_a_replaced_table_is_read_whole(spark, scratch):
    table = SnapshotTable(spark, scratch + "/t", ["k"], [])
    table.replace(spark.range(3).toDF("k"))
    table.replace(table.read().where("k > 0"))
    assert sorted(r.k for r in table.read().collect()) == [1, 2]
