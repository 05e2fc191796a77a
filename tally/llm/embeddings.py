"""Near duplicates among embeddings, by NN-descent.

Each vector has a short list of near neighbours. The lists start from a few buckets of random projections, and comparing
the neighbours of each vector with each other improves them until they settle. Then more buckets join in and the descent
goes on, until a new start adds next to nothing. Only neighbours within twice the angle of a link are listed: two vectors
linked to the same one are no further apart. The search sends vectors as 16-bit codes; pairs too close to the threshold to
tell by their codes are computed in full.

The pairs over the threshold tie vectors into components. A list full of such pairs may have no room for more, so vectors
with full lists are compared once more, and all their pairs over the threshold count. Links are then counted within whole
components, in blocks. Equal vectors are one throughout. The result is audited against a brute-force search for a sample of
vectors; if it misses too many links, the search goes on with longer lists.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.blocks import TASK, Linked, by_row, in_blocks, stored
from tally.operators.graph import connected_components
from tally.operators.joins import splittable
from tally.sources import read_table

BUCKET, BLOCK, NEIGHBOURS = 500, 2_000, 6
SCALE = 32_767


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1, as packed doubles; those that have no direction are left out."""
    for rows in batches:
        ids, units = [], []
        for i, v in zip(rows.column("id").to_pylist(), rows.column("vector")):
            if not v.is_valid or v.values.null_count:
                continue
            x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            scale = np.abs(x).max(initial=0)
            if np.isfinite(scale) and scale > 0:
                x = x / scale
                ids.append(i)
                units.append((x / np.linalg.norm(x)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(units, pa.binary())], names=["id", "unit"])


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors with their components rounded to 16 bits."""
    for rows in batches:
        codes = [np.rint(np.frombuffer(u) * SCALE).astype(np.int16).tobytes() for u in rows.column("unit").to_pylist()]
        yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(codes, pa.binary())], names=["id", "code"])


def _matrix(packed: list[bytes], kind: str) -> np.ndarray:
    """Packed vectors of one size, of the kind ``unit`` (doubles) or ``code``, one per row."""
    if kind == "unit":
        return np.frombuffer(b"".join(packed)).reshape(len(packed), -1)
    return np.frombuffer(b"".join(packed), np.int16).reshape(len(packed), -1).astype(np.float32) / SCALE


def _bucketed(vectors: DataFrame, n: int, threshold: float, miss: float, seed: int) -> DataFrame:
    """The ``n`` vectors in buckets of about ``BUCKET``; a pair at the threshold shares none with probability ``miss``."""
    bits = max(1, math.ceil(math.log2(max(n, 2) / BUCKET)))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    tables = max(1, math.ceil(math.log(miss) / math.log(1 - together)))
    kind = vectors.columns[1]
    placed = stored(vectors.mapInArrow(
        _buckets(kind, tables, bits, seed), f"id long, {kind} binary, buckets array<long>"), "bucketed-vectors")
    return placed.select(F.explode("buckets").alias("bucket"), "id", kind)


def _buckets(kind: str, tables: int, bits: int, seed: int):
    """A bucket per table for each vector: the sides of ``bits`` random planes that it lies on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            packed = rows.column(kind).to_pylist()
            for size in sorted({len(v) for v in packed}):
                at = np.array([i for i, v in enumerate(packed) if len(v) == size])
                x = _matrix([packed[i] for i in at], kind)
                planes = np.random.default_rng([seed, size]).normal(size=(x.shape[1], tables * bits))
                sides = (x @ planes > 0).reshape(len(at), tables, bits)
                keys = (sides << np.arange(bits)).sum(axis=2) + (np.arange(tables) << bits) + (size << 40)
                lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * tables, pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*rows.take(pa.array(at)).columns, lists], names=["id", kind, "buckets"])

    return run


def _groups(rows: pd.DataFrame, key: str, kind: str = "unit") -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each group of a task, where its rows are and the cosines of the pairs that the task compares; others are -2."""
    keys, own, packed = rows[key].to_numpy(), rows.own.to_numpy(), rows[kind].to_numpy()
    order, crossing = np.argsort(keys, kind="stable"), (own != own[0]).any()
    for at in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        x = _matrix(packed[at].tolist(), kind)
        cosine = x @ x.T
        np.fill_diagonal(cosine, -2)
        if crossing:
            cosine[own[at][:, None] == own[at]] = -2
        yield at, cosine


def _nearest(key: str, k: int, least: float):
    def run(task: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        src, dst, cosines = [], [], []
        for at, cosine in _groups(rows, key, "code"):
            some = np.flatnonzero(cosine.max(axis=1) >= least)
            if len(some):
                near = np.argpartition(-cosine[some], min(k, len(at) - 1), axis=1)[:, :k]
                src.append(np.repeat(at[some], near.shape[1]))
                dst.append(at[near].ravel())
                cosines.append(cosine[some[:, None], near].ravel())
        if not src:
            return pd.DataFrame({"id": [], "other": [], "cosine": []})
        ids = rows.id.to_numpy()
        out = pd.DataFrame({
            "id": ids[np.concatenate(src)], "other": ids[np.concatenate(dst)], "cosine": np.concatenate(cosines).astype(float)})
        return out[(out.cosine >= least) & (out.id != out.other)].drop_duplicates(["id", "other"])

    return run


def _tied(threshold: float):
    """In each bucket, tie together all vectors that are linked, directly or through others."""
    def run(task: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found, ids = [], rows.id.to_numpy()
        for at, cosine in _groups(rows, "bucket"):
            near, linked = cosine >= threshold, Linked(len(at))
            for i in np.flatnonzero(near.any(axis=1)):
                others = np.flatnonzero(near[i])
                linked.join(np.full(len(others), i), others)
            tied = linked.labels != np.arange(len(at))
            found.append(pd.DataFrame({"src": ids[at[tied]], "dst": ids[at[linked.labels[tied]]]}))
        return pd.concat(found).drop_duplicates()

    return run


def _compared(rows: DataFrame, keys: DataFrame, compare, schema: str) -> DataFrame:
    """What ``compare`` finds among the rows of each group; ``keys`` holds the group of every row."""
    key = keys.columns[0]
    sizes = keys.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    # Few groups need more than one block. Their table is written, so Spark knows its size when it plans the join.
    heavy = stored(sizes.where(F.col("n") > BLOCK), "heavy-groups")
    return in_blocks(rows.join(heavy, key, "left"), key, "id", F.coalesce("n", F.lit(1)), keys.count(), BLOCK).groupBy(
        *TASK).applyInPandas(compare, schema)


def _search(rows: DataFrame, keys: DataFrame, k: int, least: float) -> DataFrame:
    """The ``k`` nearest of each row within each of its groups, if their cosine is ``least`` or more."""
    return _compared(rows, keys, _nearest(keys.columns[0], k, least), "id long, other long, cosine double")


def _best(candidates: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
    return candidates.dropDuplicates(["id", "other"]).withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= k).drop("place")


def _refined(graph: DataFrame, codes: DataFrame, k: int, least: float) -> DataFrame:
    """Compare all vectors that have a neighbour in common, or are neighbours, and keep the nearest."""
    there, back = graph.select(F.col("id").alias("around"), F.col("other").alias("id")), graph.select("other", "id")
    both = stored(there.union(back).union(graph.select("id", "id")).union(graph.select("other", "other")).distinct(), "around")
    return _best(graph.union(_search(both.join(codes, "id"), both.select("around"), k, least)), k)


def _open_links(graph: DataFrame, threshold: float, k: int) -> int:
    """How many links are listed by vectors whose lists have room for more."""
    each = graph.where(F.col("cosine") >= threshold).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return each.where(F.col("n") < k).agg(F.sum("n")).first()[0] or 0


def neighbour_graph(codes: DataFrame, threshold: float, k: int, seed: int = 0, descend: bool = True) -> DataFrame:
    """``(id, other, cosine)``: up to ``k`` near neighbours of each vector, from ``(id, code)``.

    Every start misses one link in ten at the threshold, if nothing else leads to it. So once a start adds no more than one
    link in a hundred, about one in a thousand is left. Without ``descend`` the graph is that of the first start.
    """
    n, least, graph, links = codes.count(), 2 * threshold**2 - 1.001, None, 0
    for start in itertools.count():
        rows = _bucketed(codes, n, threshold, 0.1, 1000 * seed + start)
        found = _search(rows, rows.select("bucket"), k, least)
        graph = stored(_best(graph.union(found) if graph else found, k), "neighbours")
        if not descend:
            return graph
        listed = _open_links(graph, threshold, k)
        while True:
            graph = stored(_refined(graph, codes, k, least), "neighbours")
            before, listed = listed, _open_links(graph, threshold, k)
            if abs(listed - before) <= 0.001 * before:
                break
        if start and listed - links <= 0.01 * listed:
            return graph
        links = listed


def _exact_links(threshold: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            cosine = [np.frombuffer(a) @ np.frombuffer(b) for a, b in zip(rows.unit, rows.other_unit)]
            yield rows.loc[np.array(cosine, dtype=float) >= threshold, ["src", "dst"]]

    return run


def _links(graph: DataFrame, points: DataFrame, threshold: float, doubt: float) -> DataFrame:
    """The pairs of the graph that are linked; those within ``doubt`` of the threshold are computed in full."""
    pairs = graph.select(F.col("id").alias("src"), F.col("other").alias("dst"), (F.col("cosine") - threshold).alias("over"))
    unsure = pairs.where(F.abs("over") <= doubt).join(points.select(F.col("id").alias("src"), "unit"), "src").join(
        points.select(F.col("id").alias("dst"), F.col("unit").alias("other_unit")), "dst")
    return pairs.where(F.col("over") > doubt).select("src", "dst").union(
        unsure.select("src", "dst", "unit", "other_unit").mapInPandas(_exact_links(threshold), "src long, dst long"))


def _crowded_links(graph: DataFrame, units: DataFrame, threshold: float, k: int, doubt: float, seed: int) -> DataFrame:
    """Ties among vectors whose lists hold nothing but links: only two such vectors can both lack their link."""
    near = graph.where(F.col("cosine") >= threshold - doubt)
    full = near.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    crowded = stored(units.join(full, "id", "left_semi"), "crowded-vectors")
    # These pairs are not refined through common neighbours, so fewer of them may slip through the buckets.
    rows = _bucketed(crowded, crowded.count(), threshold, 1e-6, seed)
    return stored(_compared(rows, rows.select("bucket"), _tied(threshold), "src long, dst long"), "crowded-links")


def _degrees(threshold: float):
    def run(task: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        linked, copies = np.zeros(len(rows), dtype=np.int64), rows.copies.to_numpy()
        for at, cosine in _groups(rows, "component"):
            linked[at] = (cosine >= threshold) @ copies[at]
        return pd.DataFrame({"id": rows.id, "linked": linked})

    return run


def _search_all(points: DataFrame, threshold: float, k: int, seed: int) -> DataFrame:
    """``(id, component, linked)`` of the distinct vectors; ``linked`` counts vectors linked to it, copies included."""
    units = points.select("id", "unit")
    graph = neighbour_graph(stored(units.mapInArrow(_codes, "id long, code binary"), "vector-codes"), threshold, k, seed)
    # Rounding moves a vector by half a unit of the code per component at most, and a cosine by twice that.
    size = (units.agg(F.max(F.length("unit"))).first()[0] or 0) // 8
    doubt = math.sqrt(size) / SCALE + 1e-5
    ties = _links(graph, points, threshold, doubt).union(_crowded_links(graph, units, threshold, k, doubt, seed))
    parts = stored(connected_components(units, ties), "vector-components")
    sizes = parts.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = parts.join(splittable(sizes), "component").join(points, "id")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    degrees = in_blocks(members, "component", "id", F.col("n"), total, BLOCK).groupBy(*TASK).applyInPandas(
        _degrees(threshold), "id long, linked long").groupBy("id").agg(F.sum("linked").alias("linked"))
    return stored(parts.join(degrees, "id", "left").fillna(0, ["linked"]), "vector-links")


def _recall(points: DataFrame, found: DataFrame, threshold: float, sample: int) -> float:
    """The share of its links that was found for a vector, on average over those of a sample that have any.

    Half of the sample is from different components, one vector each, so large components do not outweigh others and
    vectors with links are in it wherever some were found. The links are searched for among all vectors.
    """
    order = F.xxhash64("id", F.lit(5))
    each = found.where("linked > 0").groupBy("component").agg(F.min(F.struct(order.alias("order"), "id")).alias("one"))
    drawn = each.select("one.*").orderBy("order", "id").limit(sample // 2).select("id").union(
        found.orderBy(order, "id").limit(sample - sample // 2).select("id")).distinct()
    rows = points.join(drawn, "id").join(found, "id").select("id", "unit", "linked").collect()
    by_size: dict[int, list] = {}
    for r in rows:
        by_size.setdefault(len(r.unit), []).append(r)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in batches:
            for size, own in by_size.items():
                those = some[some.unit.str.len() == size]
                if len(those):
                    x = np.frombuffer(b"".join(those.unit)).reshape(len(those), -1)
                    y = np.frombuffer(b"".join(r.unit for r in own)).reshape(len(own), -1)
                    ids = np.array([r.id for r in own])
                    # Pairs within rounding of the threshold may count either way.
                    near = (x @ y.T >= threshold + 1e-12) & (those.id.to_numpy()[:, None] != ids)
                    n = near.T.astype(int) @ those.copies.to_numpy()
                    yield pd.DataFrame({"id": ids[n > 0], "n": n[n > 0]})

    true = {r.id: r.n for r in points.mapInPandas(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()}
    shares = [min(1.0, r.linked / true[r.id]) for r in rows if r.id in true]
    return sum(shares) / len(shares) if shares else 1.0


def vector_near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95,
    recall: float = 0.99, sample: int = 1000,
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per input row.

    Vectors are linked when their cosine, in double precision, is at least ``threshold``. A vector that is null,
    zero, or has a null or non-finite component links with nothing, nor do vectors of different sizes. The vector
    with the smallest id of a component is kept. Rows that repeat an id are vectors of their own, of which the first may be
    kept; those without an id come last. ``sample`` vectors, at most, are collected for the audit; while it finds less than
    ``recall``, the search starts again with longer lists.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("doc_id"), F.col(vector_col).alias("vector"))
    found = by_row(rows, lambda rows: _components(rows, threshold, recall, sample), "component_id")
    return found.withColumnRenamed("doc_id", "vec_id")


def _components(rows: DataFrame, threshold: float, recall: float, sample: int) -> DataFrame:
    """The components of vectors with different ids."""
    rows = rows.withColumnRenamed("doc_id", "id")
    usable = stored(rows.where("id is not null").mapInArrow(_unit_rows, "id long, unit binary"), "unit-vectors")
    points = stored(usable.groupBy("unit").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "points")
    k, seed = NEIGHBOURS, 0
    while True:
        found = _search_all(points, threshold, k, seed)
        if _recall(points, found, threshold, sample) >= recall:
            break
        k, seed = 2 * k, seed + 1
    per_unit = points.join(found, "id").select("unit", "component", (F.col("linked") + F.col("copies") - 1).alias("n"))
    linked = usable.join(splittable(per_unit), "unit").select("id", "component", "n").distinct()
    component = F.coalesce("component", "id")
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return vector_near_duplicates(read_table(spark, tables_dir, "embeddings"))
