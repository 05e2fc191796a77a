import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["movies", "ratings", "trips", "videos", "feed_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def shuffled_rows(spark, query) -> int:
    """Rows that all shuffles write for the DataFrame that ``query()`` returns."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = query()
        df.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    nodes, rows = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            rows += node.metrics().apply("shuffleRecordsWritten").value()
    return rows


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="tally-checkpoints-")
        session.conf.set("spark.checkpoint.dir", path)
        session.sparkContext.setCheckpointDir(path)
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tally-test-")


def duck_for(name: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir(name)}/{t}.parquet')")
    return con


def normalize(value):
    if isinstance(value, float):
        if value != value:
            return "NaN"
        return float(f"{value:.10g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(records) -> list[tuple]:
    out = [tuple(normalize(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
