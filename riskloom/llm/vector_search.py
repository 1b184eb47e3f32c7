"""Cosine nearest-neighbour search over an inverted file (IVF) index of randomly rotated, one-bit quantized vectors.

Vectors of each dimension are clustered into cells, and each cell is split into one or more blocks of bounded size. A
query first probes one block of its nearest cell to get a lower bound on its neighbours' cosine similarity. It then
probes only the other blocks whose cell could contain a vector that meets the bound. The index is not replicated: a task
loads one block at a time and streams that block's queries through it. A query probes few blocks on clustered data and
all of them on uniformly distributed data.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.execution import collect_bounded, truncate_lineage, create_literal_df
from riskloom.functions.draws import DEFAULT_SEED, random_fraction
from riskloom.functions.scalars import lookup_value
from riskloom.functions.sql import named, quote
from riskloom.llm.batches import build_list_column, concat_ranges, mark_run_starts
from riskloom.llm.frames import deduplicate_by_id
from riskloom.llm.one_bit_codes import (
    CODE_COLUMNS,
    ROUNDING_TOLERANCE,
    QuantizedBlock,
    Vectors,
    encode,
    random_rotation,
)
from riskloom.llm.words import mix64

# Target number of vectors per cell. Once MAX_CELLS is reached, cells grow by adding blocks.
CELL_ROWS = 8192
MAX_CELLS = 4096
# Sample size for fitting centroids: vectors per cell, and an approximate cap on total vector components.
SAMPLE_ROWS_PER_CELL = 64
MAX_SAMPLE_COMPONENTS = 2**24
MAX_DISTINCT_DIMENSIONS = 1000
MAX_TASKS = 200_000

_KMEANS_ITERATIONS = 10
_ROWS_PER_PRODUCT = 1024
_PROBE_COLUMNS = ["vec_id", "vector", "block", "to_beat"]


@dataclass(frozen=True)
class OneBitIndex:
    """A table's valid vectors with their quantized codes and block assignments, stored in the shared directory.

    A vector is valid if it has an id, is non-zero, and has only finite components. Cosine similarity is undefined
    across dimensions, so each dimension is searched separately. Rows are deduplicated by id, keeping the greatest
    vector. Other columns are ignored.
    """

    cells: _CellStats
    rows: DataFrame
    max_k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        max_k: int = 100,
        cell_rows: int = CELL_ROWS,
        seed: int = DEFAULT_SEED,
    ) -> OneBitIndex:
        """Build an index for searches of up to ``max_k`` neighbours. Sampling is used only to fit the centroids.

        Ties are broken by the smaller id, so only the first ``max_k + 1`` duplicates of a vector need to be indexed.
        """
        spark = vectors.sparkSession
        duplicate_rank = F.row_number().over(
            Window.partitionBy("vector").orderBy("vec_id")
        )
        valid_df = (
            _filter_valid_vectors(vectors, id_col, vector_col)
            .withColumn("copy", duplicate_rank)
            .filter(F.col("copy") <= max_k + 1)
        )
        valid_df = truncate_lineage(valid_df.drop("copy"))
        spaces = spark.sparkContext.broadcast(_fit_indexes(valid_df, cell_rows, seed))

        def assign_and_encode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (
                rows,
                unit_vectors,
                (first_cell, centroids, rotation),
            ) in _batch_by_dimension(batches, spaces.value):
                cell = _distances(unit_vectors, centroids).argmin(axis=1)
                assignments = {
                    "cell": first_cell + cell,
                    "radius": np.linalg.norm(unit_vectors - centroids[cell], axis=1),
                }
                yield _with_columns(
                    rows,
                    **assignments,
                    **encode(unit_vectors, centroids[cell], rotation),
                )

        schema = f"{valid_df.schema.toDDL()}, cell long, radius double, {CODE_COLUMNS}"
        encoded_df = truncate_lineage(valid_df.mapInArrow(assign_and_encode, schema))
        radii, block_counts = (
            np.zeros(
                sum(len(centroids) for _, centroids, _ in spaces.value.values()), dtype
            )
            for dtype in "dq"
        )
        for cell, radius, size in (
            encoded_df.groupBy("cell").agg(F.max("radius"), F.count("*")).collect()
        ):
            radii[cell], block_counts[cell] = radius, math.ceil(size / (2 * cell_rows))
        cells = _CellStats(spaces, radii, block_counts)
        layout = zip(range(len(block_counts)), cells.first_blocks, block_counts)
        index_df = encoded_df.join(
            F.broadcast(
                create_literal_df(spark, layout, "cell long, first long, parts long")
            ),
            "cell",
        )
        index_df = index_df.select(
            "*", *named(block="int(first + pmod(hash(vec_id), parts))")
        )
        return cls(cells, index_df.drop("radius", "first", "parts"), max_k)

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        confidence: float = 2.5,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Find the ``k`` nearest neighbours of each valid query, excluding the vector with the query's own id.

        Error bounds are ``confidence`` standard deviations wide; at 2.5, under 1% of true neighbours fall outside.
        Returns ``query_id``, ``rank`` (1-based, ties broken by the smaller id), ``vec_id`` and ``score``, the exact
        cosine similarity in double precision. A query returns fewer rows only if the index has too few vectors of its
        dimension; empty inputs return no rows.
        """
        if not 1 <= k <= self.max_k:
            raise ValueError(
                f"k must lie between 1 and the index's max_k, {self.max_k}"
            )
        queries = _filter_valid_vectors(queries, id_col, vector_col)
        schema = f"{queries.schema.toDDL()}, block int, to_beat double"
        first_pass_df = truncate_lineage(
            self._receive(
                queries.mapInArrow(self.cells.send_home, schema), k, confidence
            )
        )
        probes_df = first_pass_df.select(_PROBE_COLUMNS)
        second_pass_df = self._receive(
            probes_df.mapInArrow(self.cells.send_abroad, probes_df.schema),
            k,
            confidence,
        )

        candidates_df = (
            first_pass_df.unionByName(second_pass_df)
            if self.cells.parts.sum() > 1
            else first_pass_df
        )
        candidates_df = candidates_df.selectExpr(
            "vec_id AS query_id",
            "inline(arrays_zip(neighbours, scores)) AS (vec_id, score)",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def _receive(self, probes_df: DataFrame, k: int, confidence: float) -> DataFrame:
        """Search each probe's block, adding ``neighbours`` and ``scores`` and updating the ``to_beat`` threshold."""
        cells = self.cells

        def search_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_cache = {}
            for (block_id, is_probe), runs in groupby(
                _split_batches_by_block(batches), itemgetter(0)
            ):
                if is_probe:
                    yield from (
                        _search_block(rows, block_cache.get(block_id), k, confidence)
                        for _, rows in runs
                    )
                else:
                    block_cache = {
                        block_id: cells.open(
                            pa.Table.from_batches(rows for _, rows in runs)
                        )
                    }

        combined_df = self.rows.unionByName(probes_df, allowMissingColumns=True)
        schema = f"{combined_df.select(_PROBE_COLUMNS).schema.toDDL()}, neighbours array<long>, scores array<double>"
        combined_df = combined_df.repartitionById(
            int(np.clip(cells.parts.sum(), 1, MAX_TASKS)), "block"
        )
        return combined_df.sortWithinPartitions(
            "block", F.col("to_beat").isNotNull()
        ).mapInArrow(search_blocks, schema)


# Index parameters for one vector dimension: (first cell id, cell centroids, rotation matrix).
_Space = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _CellStats:
    """Index parameters per dimension, plus each cell's radius (maximum distance to its centroid) and block count."""

    spaces: Broadcast
    radii: np.ndarray
    parts: np.ndarray

    @property
    def first_blocks(self) -> np.ndarray:
        return np.cumsum(self.parts) - self.parts

    def open(self, rows: pa.Table) -> QuantizedBlock:
        first_cell, centroids, rotation = self.spaces.value[len(rows["vector"][0])]
        return QuantizedBlock(
            rows, centroids[rows["cell"][0].as_py() - first_cell], rotation
        )

    def send_home(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cells, distances in self._filled_cells(batches):
            cell = cells[distances.argmin(axis=1)]
            block = (
                self.first_blocks[cell] + _hash_ids(rows["vec_id"]) % self.parts[cell]
            )
            yield _with_columns(
                rows, block=block.astype(np.int32), to_beat=np.full(len(rows), -np.inf)
            )

    def send_abroad(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fan out each query to every remaining block that cannot be pruned by the triangle inequality."""
        for rows, cells, distances in self._filled_cells(batches):
            search_radius = np.sqrt(
                2 - 2 * rows["to_beat"].to_numpy() + ROUNDING_TOLERANCE
            )
            for cell, in_range in zip(
                cells, (distances - self.radii[cells]).T <= search_radius
            ):
                cell_queries = rows.filter(in_range) if in_range.any() else None
                for block in (
                    concat_ranges(self.first_blocks[[cell]], self.parts[[cell]]).astype(
                        np.int32
                    )
                    if cell_queries
                    else ()
                ):
                    probes = cell_queries.filter(
                        pc.not_equal(cell_queries["block"], block)
                    )
                    yield probes.set_column(2, "block", pa.repeat(block, len(probes)))

    def _filled_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield queries of one dimension, that dimension's non-empty cell ids, and the query-to-centroid distances."""
        for rows, unit_vectors, (first_cell, centroids, _) in _batch_by_dimension(
            batches, self.spaces.value
        ):
            non_empty = np.flatnonzero(
                self.parts[first_cell : first_cell + len(centroids)]
            )
            yield rows, first_cell + non_empty, _distances(
                unit_vectors, centroids[non_empty]
            )


def _search_block(
    rows: pa.RecordBatch, block: QuantizedBlock | None, k: int, confidence: float
) -> pa.RecordBatch:
    thresholds = rows["to_beat"].to_numpy().copy()
    empty_result = (np.empty(0, dtype) for dtype in (int, int, float))
    query_indices, neighbours, scores = (
        block.nearest(Vectors(rows), thresholds, k, confidence)
        if block
        else empty_result
    )
    offsets = np.searchsorted(query_indices, np.arange(len(rows) + 1))
    has_k_neighbours = np.diff(offsets) == k
    thresholds[has_k_neighbours] = scores[offsets[1:][has_k_neighbours] - 1]
    list_columns = {
        "neighbours": build_list_column(neighbours, offsets),
        "scores": build_list_column(scores, offsets),
    }
    return _with_columns(
        rows.select(_PROBE_COLUMNS), to_beat=thresholds, **list_columns
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        F.col(quote(id_col)).cast("long").alias("vec_id"),
        F.col(quote(vector_col)).alias("vector"),
    )
    valid_df = df.filter(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    return deduplicate_by_id(valid_df, "vec_id", "vector")


def _fit_indexes(vectors: DataFrame, cell_rows: int, seed: int) -> dict[int, _Space]:
    row_counts = dict(
        sorted(
            collect_bounded(
                vectors.groupBy(F.size("vector")).count(),
                MAX_DISTINCT_DIMENSIONS,
                "vector lengths",
            )
        )
    )
    if not row_counts:
        return {}
    sample_fractions, cell_counts = {}, {}
    for dim, row_count in row_counts.items():
        cell_budget = (
            row_count
            / sum(row_counts.values())
            * MAX_SAMPLE_COMPONENTS
            / dim
            / SAMPLE_ROWS_PER_CELL
        )
        cell_counts[dim] = math.ceil(min(row_count / cell_rows, cell_budget, MAX_CELLS))
        sample_fractions[dim] = cell_counts[dim] * SAMPLE_ROWS_PER_CELL / row_count
    sample_df = vectors.filter(
        f"{random_fraction('vec_id', 'centres', seed)} < {lookup_value('size(vector)', sample_fractions)}"
    )
    sample = sample_df.toArrow().sort_by("vec_id")

    spaces = {}
    for dim, first_cell in zip(row_counts, accumulate(cell_counts.values(), initial=0)):
        unit_vectors = Vectors(
            sample.filter(pc.equal(pc.list_value_length(sample["vector"]), dim))
        ).directions
        spaces[dim] = (
            first_cell,
            _fit_centroids(unit_vectors, cell_counts[dim], seed),
            random_rotation(dim, seed),
        )
    return spaces


def _fit_centroids(sample: np.ndarray, num_centroids: int, seed: int) -> np.ndarray:
    """Fit centroids using k-means with k-means++ initialization."""
    rng = np.random.default_rng(seed)
    centroids, squared_distances = np.empty((num_centroids, sample.shape[1])), np.full(
        len(sample), 4.0
    )
    for centroid in centroids:
        centroid[:] = sample[
            rng.choice(len(sample), p=squared_distances / squared_distances.sum())
        ]
        squared_distances = np.minimum(
            squared_distances,
            np.maximum(2 - 2 * sample @ centroid, ROUNDING_TOLERANCE**2),
        )
    chunks = np.split(sample, range(_ROWS_PER_PRODUCT, len(sample), _ROWS_PER_PRODUCT))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        cluster_sizes = np.bincount(assignments, minlength=num_centroids)[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, column, num_centroids) for column in sample.T]
        )
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _distances(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            1 - 2 * unit_vectors @ centroids.T + (centroids * centroids).sum(axis=1), 0
        )
    )


def _batch_by_dimension(
    batches: Iterable[pa.RecordBatch], spaces: Mapping[int, _Space]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, _Space]]:
    """Yield size-limited batches of one indexed dimension each, with their unit vectors and index parameters."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in spaces.keys() & np.unique(dims).tolist():
            dim_batch = batch.filter(dims == dim)
            for start in range(0, len(dim_batch), _ROWS_PER_PRODUCT):
                rows = dim_batch[start : start + _ROWS_PER_PRODUCT]
                yield rows, Vectors(rows).directions, spaces[dim]


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split batches into contiguous slices keyed by ``(block, is_probe)``."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        is_probe = batch["to_beat"].is_valid().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(mark_run_starts(blocks, is_probe))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield (blocks[start], is_probe[start]), batch[start:end]


def _hash_ids(ids: pa.Array) -> np.ndarray:
    return (mix64(ids.to_numpy().view(np.uint64)) >> np.uint64(1)).view(np.int64)


def _with_columns(
    rows: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch({**dict(zip(rows.column_names, rows.columns)), **columns})
