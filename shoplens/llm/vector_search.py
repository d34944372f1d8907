"""Exact search for the vectors with the highest inner products, with bounds from segment statistics.

A vector is cut into segments.  From the means and deviations of two vectors'
segments follows a lower bound of their distance, and with their lengths an upper
bound of their inner product.  Few long segments give a coarse bound, more
short ones a finer one.  Only vectors whose bounds still reach what the best ones
found have are multiplied in full, so nothing is missed.

All vectors are dealt into parts of bounded size.  Queries go to every part, find
their best vectors there, and the best of all parts are kept.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_per_group
from shoplens.sources.tables import table_path

SCALE = 256
QUERY_EVERY = 50
BEST = 5
PART_ROWS = 16_384
#: Segments of a vector, from coarse to fine.
LEVELS = (4, 16)
QUERIES_AT_A_TIME = 128
#: Floating-point numbers hold every whole number below this one.
EXACT_BELOW = 2.0**53
LOWEST = np.iinfo(np.int64).min


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, weighted so that two rows' product bounds that of their vectors."""
    size = vectors.shape[1]
    starts = np.unique(np.linspace(0, size, min(segments, size) + 1)[:-1].astype(int))
    lengths = np.diff([*starts, size])
    means = np.add.reduceat(vectors, starts, axis=1) / lengths
    apart = (vectors - np.repeat(means, lengths, axis=1)) ** 2
    return np.hstack([means * np.sqrt(lengths), np.sqrt(np.add.reduceat(apart, starts, axis=1))])


class Part:
    """Some of the vectors, all of one size, with the statistics that spare many of them a full product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.floats = ids, vectors, vectors.astype(float)
        self.levels = [segment_statistics(self.floats, n) for n in LEVELS]
        self.longest = np.linalg.norm(self.floats, axis=1).max()

    def products(self, queries: np.ndarray, longest: float, own: np.ndarray) -> np.ndarray:
        """Inner products of all queries with the vectors ``own``, as whole numbers."""
        if self.longest * longest < EXACT_BELOW:
            return (queries.astype(float) @ self.floats[own].T).astype(np.int64)
        return queries @ self.vectors[own].T

    def best(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, id, score)`` of each query's k best vectors here, its own id left out."""
        coarse, *finer = [segment_statistics(queries.astype(float), n) for n in LEVELS]
        lengths = np.linalg.norm(queries.astype(float), axis=1)
        others = ids[:, None] != self.ids
        bounds = coarse @ self.levels[0].T
        # The vectors that look best to any query show what all others have to reach.
        first = np.unique(np.argpartition(-bounds, min(k, len(self.ids) - 1), axis=1)[:, : k + 1])
        least = kth_best(np.where(others[:, first], self.products(queries, lengths.max(), first), LOWEST), k).astype(float)
        # Rounding must not cost a vector its place.
        least -= 1 + 1e-9 * self.longest * lengths
        stays = others & (bounds >= least[:, None])
        left = np.flatnonzero(stays.any(axis=0))
        for own, other in zip(finer, self.levels[1:], strict=True):
            stays[:, left] &= own @ other[left].T >= least[:, None]
            left = left[stays[:, left].any(axis=0)]
        scores = np.where(stays[:, left], self.products(queries, lengths.max(), left), LOWEST)
        i, j = np.nonzero((scores >= kth_best(scores, k)[:, None]) & (scores > LOWEST))
        i, found, scores = i, self.ids[left[j]], scores[i, j]
        order = np.lexsort((found, -scores, i))
        order = order[np.arange(len(i)) - np.searchsorted(i, i) < k]
        return ids[i[order]], found[order], scores[order]


def kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest score of each row, or the lowest number if there are fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), LOWEST)
    return np.partition(scores, -k, axis=1)[:, -k]


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, vector)``: components times ``SCALE``, rounded down; rows without an id or with a missing or infinite component are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
    return rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), scaled.alias("vector"))


def nearest(embeddings: DataFrame, every: int = QUERY_EVERY, k: int = BEST) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best vectors for each row whose id is divisible by ``every``.

    The score is the inner product in whole numbers; equal scores are ranked by
    vec_id.  Only vectors of the same size are compared, and a query never finds its
    own id.  Vectors that are null or empty, or have a component that is null or not
    finite, take no part; repeated rows count as one.  Scores have to fit a bigint.
    """
    vectors = whole_vectors(embeddings)
    parts = 1 + vectors.count() // PART_ROWS
    # Of equal vectors only the first few can be among the best, even if the query is one of them.
    once = top_per_group(vectors.distinct(), ["vector"], [F.col("vec_id")], k + 1)
    size = F.size("vector").alias("size")
    own_part = F.pmod(F.xxhash64("vector"), F.lit(parts)).alias("part")
    searched = once.select(size, own_part, F.lit(False).alias("asks"), "vec_id", "vector")
    asking = vectors.where(F.col("vec_id") % every == 0).distinct()
    everywhere = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part")
    asking = asking.select(size, everywhere, F.lit(True).alias("asks"), "vec_id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, gathered, part = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(starts, starts[1:], strict=False):
                if a == b:
                    continue
                rows = batch.slice(a, b - a)
                ids = rows.column(3).to_numpy()
                whole = rows.column(4).flatten().to_numpy().reshape(len(ids), -1)
                if place != tuple(keys[a, :2]):
                    place, gathered, part = tuple(keys[a, :2]), [], None
                if not keys[a, 2]:
                    gathered.append((ids, whole))
                    continue
                if gathered:
                    part, gathered = Part(*map(np.concatenate, zip(*gathered, strict=True))), []
                for i in range(0, len(ids) if part else 0, QUERIES_AT_A_TIME):
                    found = part.best(ids[i : i + QUERIES_AT_A_TIME], whole[i : i + QUERIES_AT_A_TIME], k)
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in found], names=["query_id", "vec_id", "score"])

    dealt = searched.unionByName(asking).repartition("size", "part").sortWithinPartitions("size", "part", "asks")
    found = dealt.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best = top_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return best.select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best vectors for every fiftieth row of the embeddings table, searched among all others."""
    return nearest(spark.read.parquet(table_path(data_dir, "embeddings")))
