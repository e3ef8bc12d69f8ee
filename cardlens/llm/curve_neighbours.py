"""Approximate nearest neighbours by cosine along shifted space-filling curves.

Vectors are projected to a few random directions and ordered along a Hilbert curve, once for each
of several projections with shifts of their own. Vectors that point the same way are likely to lie
near each other in at least one ordering, so a query is compared, exactly, with the window of
vectors around its place in every ordering.

How wide that window must be depends on the data. It is measured: exact neighbours of a bounded
sample of queries give the distance, in places, at which the target recall is reached. On vectors
with little structure the windows together cover much of the table.

Equal vectors are searched once. Vectors that are null, zero, of another than the usual length, or
hold null or non-finite components take no part. Ties go to the smaller id. Repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.storage import stored

CURVES = 8
DIRECTIONS = 4
#: Vectors of one ordering that a task compares with queries at a time.
BLOCK_ROWS = 4096
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.95
#: More than a matrix product of unit vectors can be off.
ROUNDING = 1e-9


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells (rows of coordinates below 2 ** bits) on a Hilbert curve."""
    x = cells.astype(np.uint32).T.copy()
    size = len(x)
    for level in range(bits - 1, 0, -1):
        top = np.uint32(1 << level)
        low = np.uint32(top - 1)
        for i in range(size):
            turned = (x[i] & top) > 0
            swap = np.where(turned, np.uint32(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, size):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & np.uint32(1 << level), np.uint32((1 << level) - 1), np.uint32(0))
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(size):
            key = (key << 1) | ((x[i] >> np.uint32(level)) & np.uint32(1)).astype(np.int64)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _cosine(a: Column, b: Column) -> Column:
    def total(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda s, p: s + p)
    return total(a, b) / (F.sqrt(total(a, a)) * F.sqrt(total(b, b)))


def _placed(points: DataFrame, curves: int, seed: int) -> DataFrame:
    """Every point's place (from 0) in each ordering: point, is_query, curve, place."""
    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column("vector"))
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            rng = np.random.default_rng(seed)
            width = min(DIRECTIONS, rows.shape[1])
            bits = 60 // width if width > 3 else 20
            for curve in range(curves):
                directions = np.linalg.qr(rng.normal(size=(rows.shape[1], width)))[0]
                spread = 1 / (1 + np.exp(-1.7 * np.sqrt(rows.shape[1]) * (rows @ directions)))
                cells = (spread / 2 + rng.uniform(0, 0.5, width)) * ((1 << bits) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("point"), batch.column("is_query"), pa.array(np.full(len(rows), curve, np.int32)),
                     pa.array(hilbert_keys(cells, bits))], names=["point", "is_query", "curve", "key"])

    ordered = stored(
        points.select("point", "is_query", "vector")
        .mapInArrow(keys, "point long, is_query boolean, curve int, key long")
        .repartitionByRange("curve", "key", "point").sortWithinPartitions("curve", "key", "point")
        .withColumn("row", F.monotonically_increasing_id()), "curve-orderings")
    # The number of a row holds its partition in the upper bits and its place there in the lower 33.
    part, within = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    sizes = (ordered.groupBy("curve", part.alias("part"))
             .agg(F.count("*").alias("n"), F.min(within).alias("first")))
    before = sizes.withColumn("before", F.sum("n").over(
        Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    return (ordered.withColumn("part", part).join(before, ["curve", "part"])
            .select("point", "is_query", "curve",
                    (within - F.col("first") + F.coalesce("before", F.lit(0))).alias("place")))


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The k best pairs (query, point, score) of each query."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def _ordered_sums(values: np.ndarray) -> np.ndarray:
    """Sums of rows, added from left to right as ``_cosine`` does."""
    return np.add.accumulate(values, axis=1)[:, -1]


def _top_rows(asked: np.ndarray, queries: np.ndarray, rows: np.ndarray, points: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best points of each query, by exact score and then by point.

    A matrix product finds the candidates; all within rounding distance of the last place are scored exactly.
    """
    k = min(k, len(rows))
    norms = [np.sqrt(_ordered_sums(x * x)) for x in (asked, rows)]
    rough = (asked / norms[0][:, None]) @ (rows / norms[1][:, None]).T
    least = np.partition(rough, -k, axis=1)[:, -k] - ROUNDING
    top, best = np.empty((len(asked), k), np.int64), np.empty((len(asked), k))
    for i in range(len(asked)):
        near = np.flatnonzero(rough[i] >= least[i])
        score = _ordered_sums(asked[i] * rows[near]) / (norms[0][i] * norms[1][near])
        order = np.lexsort((points[near], -score))[:k]
        top[i], best[i] = points[near[order]], score[order]
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(queries, k)), pa.array(top.ravel()), pa.array(best.ravel())],
                                      names=["query", "point", "score"])


def _window_width(points: DataFrame, places: DataFrame, k: int, recall: float, queries: int) -> int:
    """Places to look at on either side, so that the sample's exact neighbours are found."""
    sample = (points.where("is_query").orderBy(F.xxhash64("point"), "point").limit(queries)
              .select("point", "vector").toPandas())
    if sample.empty:
        return 0
    ids = sample["point"].to_numpy()
    rows = np.stack(sample["vector"]).astype(np.float64)

    def exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _top_rows(rows, ids, _matrix(batch.column("vector")), batch.column("point").to_numpy(), k)

    truth = _best(points.select("point", "vector").mapInArrow(exact, "query long, point long, score double"), k)
    truth = truth.where("query <> point")
    own = places.where("is_query").select(F.col("point").alias("query"), "curve", F.col("place").alias("from"))
    gaps = (truth.join(places.select("point", "curve", "place"), "point").join(own, ["query", "curve"])
            .groupBy("query", "point").agg(F.min(F.abs(F.col("place") - F.col("from"))).alias("gap")).toPandas())
    return int(np.ceil(np.quantile(gaps["gap"], recall))) if len(gaps) else 0


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
            curves: int = CURVES, recall: float = TARGET_RECALL, seed: int = 11) -> DataFrame:
    """The k nearest other vectors of every query: query_id, rank (from 1), vec_id, score.

    ``is_query`` is a condition on the input's columns. A query with fewer than k others gets all.
    """
    rows = (vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if usual is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                           F.lit(0.0).alias("score")).limit(0)
    rows = rows.where(F.size("vector") == usual["n"]).dropDuplicates(["vec_id", "vector"])
    # Of equal vectors, only the k + 1 smallest ids can be among a query's k nearest others.
    first = Window.partitionBy("vector").orderBy("vec_id")
    kept = (rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
            .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asked = rows.where("is_query").groupBy("vector").agg(F.lit(True).alias("is_query"))
    # Points are numbered in the order of their first ids, so that ties between points go to smaller ids.
    points = stored(kept.join(asked, "vector", "left").withColumn("first_id", F.col("ids")[0]).orderBy("first_id").select(
        "ids", "vector", F.coalesce("is_query", F.lit(False)).alias("is_query"),
        F.monotonically_increasing_id().alias("point")), "curve-points")
    places = stored(_placed(points, curves, seed), "curve-places")
    width = _window_width(points, places, k + 1, recall, CALIBRATION_QUERIES)

    block = F.floor(F.col("place") / BLOCK_ROWS)
    reach = [F.floor((F.col("place") + w) / BLOCK_ROWS) for w in (-width, width)]
    there = places.select("point", "curve", block.alias("block"), F.lit(False).alias("asks"))
    asking = places.where("is_query").select("point", "curve", F.explode(F.sequence(
        F.greatest(reach[0], F.lit(0)), reach[1])).alias("block"), F.lit(True).alias("asks"))
    met = (there.unionByName(asking).join(points.select("point", "vector"), "point")
           .repartition("curve", "block").sortWithinPartitions("curve", "block", "asks"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        parts: list = []
        stack = (np.zeros(0, np.int64), np.zeros((0, 0)))
        for batch in batches:
            curve, block, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("curve", "block", "asks"))
            if not len(curve):
                continue
            ids, rows = batch.column("point").to_numpy(), _matrix(batch.column("vector"))
            edges = np.flatnonzero((np.diff(curve) != 0) | (np.diff(block) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip(np.r_[0, edges], np.r_[edges, len(curve)], strict=True):
                if held != (curve[a], block[a]):
                    held, parts, stack = (curve[a], block[a]), [], None
                if not asks[a]:
                    parts.append((ids[a:b], rows[a:b]))
                    continue
                if stack is None and parts:
                    stack = tuple(np.concatenate(x) for x in zip(*parts, strict=True))
                if stack is not None:
                    for at in range(a, b, 512):
                        own = slice(at, min(at + 512, b))
                        yield _top_rows(rows[own], ids[own], stack[1], stack[0], k + 1)

    pairs = met.mapInArrow(compare, "query long, point long, score double")
    pairs = _best(pairs.groupBy("query", "point").agg(F.max("score").alias("score")), k + 1)
    to = points.select("point", "ids", F.col("vector").alias("to"))
    of = points.select(F.col("point").alias("query"), F.col("vector").alias("of"))
    scored = pairs.select("query", "point").join(to, "point").join(of, "query").select(
        "of", F.explode("ids").alias("vec_id"), _cosine(F.col("of"), F.col("to")).alias("score"))
    queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("of"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.join(scored, "of").where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
