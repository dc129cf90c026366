"""Approximate nearest neighbour search by cosine similarity, with query-aware collision counting.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor
Search" (VLDB 2015). Each hash function is a single random projection of the unit vectors, stored as
a sorted array. A vector collides with a query in a projection if it lies in a window centred on the
query. The windows widen with the search radius (virtual rehashing). Vectors that reach the
collision threshold are verified, and the search of a segment ends once the top k all lie within the
radius. A task keeps a running top k per query across segments, so later segments need only one
narrower window, and the task emits a single result list per query.

Null vectors, zero vectors, vectors with a null or non-finite component, and rows with a null id are
dropped. Ids are deduplicated, other columns are ignored, and vectors of different dimensions are
not compared.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, forall, pmod, size, xxhash64

from shelfpulse.llm.arrays import from_list_array, single_row_batch
from shelfpulse.llm.corpus import deduplicate_by_key
from shelfpulse.llm.segments import Segment, search_segments, write_segments
from shelfpulse.operators.ranking import top_n_per_group

QUERY_BLOCK_BYTES = 32 << 20

_SEGMENT_SCHEMA = (
    "vec_ids array<long>, vectors array<double>, directions array<float>,"
    " projections array<float>, order array<int>"
)
# Half-width of the window around the query, as a multiple of the search radius.
_HALF_WIDTH = 1.4
_INITIAL_RADIUS = 1 / 16
_RADIUS_GROWTH_FACTOR = 2.0


@dataclass(frozen=True)
class IndexSettings:
    """LSH settings. More ``projections`` trade space and counting time for fewer candidates."""

    projections: int = 64
    segment_rows: int = 8000
    seed: int = 0


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` of finite, nonzero vectors, deduplicated by id."""
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_vectors = vectors.filter(is_finite & exists("embedding", lambda x: x != 0))
    return deduplicate_by_key(valid_vectors, "vec_id", "embedding")


def build_vector_index(
    df: DataFrame, path: str, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Index valid vectors in a new directory and return the stored index. No training is needed."""
    vectors = filter_valid_vectors(df)
    n_segments = max(1, math.ceil(vectors.count() / settings.segment_rows))

    def index_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_build_segment(group, settings)])

    segmented = vectors.withColumns(
        {"segment": pmod(xxhash64("vec_id"), n_segments), "length": size("embedding")}
    )
    index = segmented.groupBy("segment", "length").applyInArrow(
        index_group, _SEGMENT_SCHEMA
    )
    return write_segments(index, path)


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    count: int = 5,
    miss_chance: float = 0.05,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the ``count`` approximate nearest neighbours of each query.

    Each row has ``query_id``, ``rank``, ``vec_id`` and the cosine similarity ``score``. A query's
    own id is excluded, ties are broken by the smaller id, and if there are too few candidates all
    are returned.

    ``miss_chance`` is an approximate upper bound on the probability of missing a true neighbour;
    which ones are missed depends on the segments that share a task. At 0 every vector is verified,
    giving the exact search to measure ``recall`` against.
    """
    candidates = search_segments(
        index,
        filter_valid_vectors(queries),
        8 * (size("embedding") + 1),
        block_bytes,
        partial(_search_neighbours, count, miss_chance),
        "query_id long, vec_id long, score double",
    )
    top_k = top_n_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], count)
    return top_k.select("query_id", "rank", "vec_id", "score")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    total = exact.count()
    hits = exact.join(retrieved, ["query_id", "vec_id"], "left_semi").count()
    return hits / total if total else 1.0


def _build_segment(group: pa.Table, settings: IndexSettings) -> pa.RecordBatch:
    group = group.sort_by("vec_id")
    vectors = _rescale(
        from_list_array(group["embedding"])[0].reshape(group.num_rows, -1)
    )
    directions = _directions(vectors.shape[1], settings)
    projections = (directions @ (vectors / _lengths(vectors)[:, None]).T).astype(
        np.float32
    )
    order = np.argsort(projections, axis=1)
    return single_row_batch(
        vec_ids=group["vec_id"].to_numpy(),
        vectors=vectors.reshape(-1),
        directions=directions.reshape(-1),
        projections=np.take_along_axis(projections, order, axis=1).reshape(-1),
        order=order.astype(np.int32).reshape(-1),
    )


def _directions(dimension: int, settings: IndexSettings) -> np.ndarray:
    rng = np.random.default_rng(settings.seed)
    return rng.standard_normal((settings.projections, dimension), np.float32)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two to avoid norm overflow or underflow, preserving cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


class _Nearest(NamedTuple):
    """The top-k verified neighbours of one query, nearest first."""

    ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)

    def merged(self, ids: np.ndarray, scores: np.ndarray, count: int) -> "_Nearest":
        ids = np.append(self.ids, ids)
        scores = np.append(self.scores, scores)
        top_indices = np.lexsort((ids, -scores))[:count]
        return _Nearest(ids[top_indices], scores[top_indices])

    def farthest(self, count: int) -> float:
        """Return the unit-vector distance to the k-th neighbour, or infinity if there are fewer."""
        return (
            math.sqrt(max(2 - 2 * self.scores[-1], 0))
            if len(self.ids) == count
            else math.inf
        )


class _SortedProjections:
    """An index segment loaded for searching."""

    def __init__(self, segment: Segment, miss_chance: float):
        self.ids = segment["vec_ids"].to_numpy()
        self.vectors = segment["vectors"].to_numpy().reshape(len(self.ids), -1)
        self._lengths = _lengths(self.vectors)
        self._directions = (
            segment["directions"].to_numpy().reshape(-1, self.vectors.shape[1])
        )
        self._order = (
            segment["order"].to_numpy().astype(np.min_scalar_type(len(self.ids)))
        )
        # Offset the sorted arrays into disjoint ranges and flatten them so one search covers all.
        self._widest = 2.01 * float(_lengths(self._directions).max())
        self._shifts = 4 * self._widest * np.arange(len(self._directions))
        projections = segment["projections"].to_numpy().reshape(-1, len(self.ids))
        self._keys = (projections + self._shifts[:, None]).reshape(-1)
        self._threshold = _collision_threshold(len(self._directions), miss_chance)

    def improved(
        self, top_k: _Nearest, query_id: int, query: np.ndarray, count: int
    ) -> _Nearest:
        """Return the nearest neighbours among ``top_k`` and this segment's vectors."""
        query_norm = _lengths(query)
        centres = self._directions @ (query / query_norm) + self._shifts
        low = high = np.searchsorted(self._keys, centres)
        collisions = np.zeros(len(self.ids), np.int64)
        unverified = self.ids != query_id
        radius = max(
            _INITIAL_RADIUS, top_k.farthest(count) if len(top_k.ids) == count else 0
        )
        while unverified.any():
            half_width = min(_HALF_WIDTH * radius, self._widest)
            new_low, new_high = np.searchsorted(
                self._keys, [centres - half_width, centres + half_width]
            )
            collisions += self._entries_per_vector(
                [*zip(new_low, low), *zip(high, new_high)]
            )
            low, high = new_low, new_high

            candidates = np.flatnonzero(unverified & (collisions >= self._threshold))
            unverified[candidates] = False
            # Sum row by row so that identical vectors get exactly the same score.
            dots = (self.vectors[candidates] * query).sum(axis=1)
            top_k = top_k.merged(
                self.ids[candidates],
                dots / (self._lengths[candidates] * query_norm),
                count,
            )

            if top_k.farthest(count) <= radius:
                break
            radius = min(radius * _RADIUS_GROWTH_FACTOR, top_k.farthest(count))
        return top_k

    def _entries_per_vector(self, ranges: Iterable[tuple[int, int]]) -> np.ndarray:
        entries = np.concatenate([self._order[start:stop] for start, stop in ranges])
        return np.bincount(entries, minlength=len(self.ids))


def _collision_threshold(projections: int, miss_chance: float) -> int:
    """Return the minimum number of collisions for a vector to become a candidate.

    A vector at the search radius falls below it with a probability of about ``miss_chance``.
    """
    if miss_chance == 0:
        return 0
    prob = 2 * NormalDist().cdf(_HALF_WIDTH) - 1
    collision_dist = NormalDist(
        projections * prob, math.sqrt(projections * prob * (1 - prob))
    )
    return min(math.floor(collision_dist.inv_cdf(miss_chance)), projections)


def _search_neighbours(
    count: int, miss_chance: float, queries: pa.Table, segments: Iterator[Segment]
) -> Iterator[pa.RecordBatch]:
    results: dict[int, _Nearest] = {}
    for segment in segments:
        index = _SortedProjections(segment, miss_chance)
        dimension = index.vectors.shape[1]
        same_dim_queries = queries.filter(
            pc.equal(pc.list_value_length(queries["embedding"]), dimension)
        )
        vectors = _rescale(
            from_list_array(same_dim_queries["embedding"])[0].reshape(-1, dimension)
        )
        for query_id, query in zip(same_dim_queries["vec_id"].to_pylist(), vectors):
            results[query_id] = index.improved(
                results.get(query_id, _Nearest()), query_id, query, count
            )
    if results:
        ids, scores = zip(*results.values())
        yield pa.record_batch(
            {
                "query_id": np.repeat(
                    list(results), [len(neighbour_ids) for neighbour_ids in ids]
                ),
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )
