"""Reports over the related-video graph of the latest crawl of each video.

Directed edges are the distinct ``(video_id, related_id)`` links of the latest crawls without self
links; nodes are every crawled video id plus every listed related id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import graph
from tally.plans.videos import related_video_edges
from tally.sources.tables import read_table


def video_links(videos: DataFrame) -> DataFrame:
    """``(src, dst)`` of the related-video links, without links of a video to itself."""
    return related_video_edges(videos).where(F.col("video_id") != F.col("related_id")).select(
        F.col("video_id").alias("src"), F.col("related_id").alias("dst"))


def video_graph(videos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes(id), edges(src, dst))`` of the related-video links, checkpointed.

    Both come from the latest crawl of every video, a shuffle of the whole listing table; iterative
    algorithms read them many times, so they are written once to the checkpoint folder.
    """
    edges = video_links(videos).checkpoint(eager=True)
    nodes = videos.select(F.col("video_id").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    return nodes.checkpoint(eager=True), edges


def related_video_pagerank(videos: DataFrame, tol: float = 1e-4) -> DataFrame:
    """PageRank of every node (damping 0.85, dangling mass spread evenly), ranks summing to 1."""
    nodes, edges = video_graph(videos)
    ranks = graph.pagerank(nodes, edges, damping=0.85, tol=tol)
    return ranks.select(F.col("id").alias("video_id"), "rank")


def related_video_components(videos: DataFrame) -> DataFrame:
    """Connected clusters through related-video links (undirected): smallest id and size per node."""
    nodes, edges = video_graph(videos)
    labels = graph.connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("id").alias("video_id"), "component", "size")


def related_video_hops(videos: DataFrame, seed: str | DataFrame | None = None, max_hops: int = 3) -> DataFrame:
    """Videos reachable from a seed within ``max_hops`` directed hops, with the shortest distance.

    ``seed`` is a video id or a one-column DataFrame of ids; by default the video with the most outgoing
    links (ties: smaller id), chosen by Spark without leaving the cluster.
    """
    edges = video_links(videos).checkpoint(eager=True)
    if seed is None:
        seeds = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n")).orderBy(
            F.col("n").desc(), F.col("id").asc()
        ).limit(1).select("id")
    elif isinstance(seed, str):
        seeds = videos.sparkSession.createDataFrame([(seed,)], "id string")
    else:
        seeds = seed.select(F.col(seed.columns[0]).alias("id"))
    reached = graph.bounded_hops(seeds, edges, max_hops)
    return reached.select(F.col("id").alias("video_id"), F.col("hops").cast("int").alias("hops"))


def _videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "videos")


def run_related_video_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_video_pagerank(_videos(spark, tables_dir))


def run_related_video_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_video_components(_videos(spark, tables_dir))


def run_related_video_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_video_hops(_videos(spark, tables_dir), None, 3)
