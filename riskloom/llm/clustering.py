"""K-means on integer-quantized vectors, using lookup tables to compute distances.

After quantization, a dimension has only a few hundred distinct values, so each block of vectors is dictionary-encoded
per dimension. Each iteration precomputes the squared difference between every dictionary value and every centroid.
A distance is then the sum of one table lookup per dimension.

All arithmetic is exact, so results are identical on any Spark cluster. The vectors are never shuffled: each iteration
emits only one set of partial sums per task and cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.execution import truncate_lineage, create_literal_df
from riskloom.functions.sql import named, quote
from riskloom.llm.batches import (
    lengths_to_offsets,
    build_list_column,
    flatten_list_column,
    mark_run_starts,
)

# Small enough for dictionary codes to fit in 16 bits.
BLOCK_ROWS = 8192
# Centroids are broadcast to every task; this many components take 64 MB.
MAX_CENTROID_COMPONENTS = 2**23

_CENTROIDS_PER_TABLE = 256
_LONG_LIMIT = 2**63
_HALF_BITS = 32
_BLOCK_SCHEMA = (
    "ids array<long>, occurring array<long>, bounds array<long>, places binary"
)
_MEMBER_SCHEMA = "vec_id long, cluster int, distance long"
_CLUSTER_SCHEMA = "cluster int, size long, inertia long, centroid array<long>"


@dataclass(frozen=True)
class Clustering:
    """The result of a k-means run.

    ``members`` holds each vector's ``vec_id``, ``cluster`` and squared ``distance`` to the cluster's centroid.
    ``clusters`` holds each ``cluster`` with its ``size``, ``centroid`` and ``inertia`` (sum of squared distances).
    The ``inertia`` attribute is the total over all clusters. Any sum that overflows 64 bits is null.
    """

    members: DataFrame
    clusters: DataFrame
    inertia: int | None


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    dimensions: int,
    rounds: int = 5,
    scale: float = 256,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clustering:
    """Run k-means after quantizing each component ``x`` to the integer ``floor(scale * x)``.

    Centroids are initialized to the ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>``, or to all vectors if
    there are fewer. Each iteration assigns every vector to the nearest centroid (lowest index on ties) and updates
    the centroid of every non-empty cluster to its mean, rounded down. A final pass produces the assignments.

    Vectors are skipped if they are null, do not have exactly ``dimensions`` components, or contain a null or
    non-finite value. Rows with null or duplicate ids are included, but null ids are picked last as initial centroids.
    Other columns are ignored, and empty input yields no clusters. Components large enough for a distance to
    overflow 64 bits raise an error; use a smaller ``scale`` in that case.
    """
    _validate_centroid_size(k, dimensions)
    spark = vectors.sparkSession
    valid_df = _filter_valid_vectors(vectors, dimensions, id_col, vector_col)

    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    centroids = _quantize_vectors(
        valid_df.orderBy(sample_key.asc_nulls_last(), "vector").limit(k).toArrow(),
        dimensions,
        scale,
    )
    if not len(centroids):
        return Clustering(
            create_literal_df(spark, [], _MEMBER_SCHEMA),
            create_literal_df(spark, [], _CLUSTER_SCHEMA),
            0,
        )
    blocks = truncate_lineage(
        valid_df.mapInArrow(
            partial(_encode_blocks, dimensions=dimensions, scale=scale), _BLOCK_SCHEMA
        )
    )

    for rounds_left in range(rounds, -1, -1):
        centroids_bc = spark.sparkContext.broadcast(centroids)
        sizes, inertias, sums = _compute_cluster_sums(blocks, centroids_bc)
        means = np.where(
            sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids
        ).astype(np.int64)
        if not rounds_left or np.array_equal(means, centroids):
            break
        centroids_bc.unpersist()
        centroids = means

    cluster_rows = zip(
        range(len(centroids)), sizes, map(_long_or_null, inertias), centroids.tolist()
    )
    return Clustering(
        blocks.mapInArrow(
            partial(_assign_clusters, centroids=centroids_bc), _MEMBER_SCHEMA
        ),
        create_literal_df(spark, cluster_rows, _CLUSTER_SCHEMA),
        _long_or_null(inertias.sum()),
    )


def assign_vectors(
    vectors: DataFrame,
    clusters: DataFrame,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign new vectors to the ``clusters`` (or a subset of them) from a previous run with the same ``scale``.

    Returns the same columns as ``Clustering.members``, in one pass with no shuffle and no centroid updates. Ties and
    invalid rows are handled as in ``cluster_vectors``. The result is empty if there are no clusters.
    """
    spark = vectors.sparkSession
    k, dimensions = clusters.agg(F.count("*"), F.max(F.size("centroid"))).first()
    if not k:
        return create_literal_df(spark, [], _MEMBER_SCHEMA)
    _validate_centroid_size(k, dimensions)
    centroid_table = clusters.select("cluster", "centroid").toArrow().sort_by("cluster")
    cluster_ids = centroid_table["cluster"].to_numpy().astype(np.int32)
    centroids = spark.sparkContext.broadcast(
        flatten_list_column(centroid_table["centroid"])[0].reshape(k, dimensions)
    )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _assign_clusters(
            _encode_blocks(batches, dimensions, scale), centroids
        ):
            yield members.set_column(
                1, "cluster", pa.array(cluster_ids[members["cluster"].to_numpy()])
            )

    return _filter_valid_vectors(vectors, dimensions, id_col, vector_col).mapInArrow(
        assign_partition, _MEMBER_SCHEMA
    )


def _validate_centroid_size(k: int, dimensions: int) -> None:
    if k < 1 or dimensions < 1 or k * dimensions > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"k and dimensions must be positive, and their product at most {MAX_CENTROID_COMPONENTS:,}"
        )


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        F.col(quote(id_col)).cast("long").alias("vec_id"),
        F.col(quote(vector_col)).alias("vector"),
    )
    return df.filter(
        f"size(vector) = {dimensions} AND forall(vector, x -> abs(x) < double('inf'))"
    )


def _long_or_null(total: int) -> int | None:
    return total if total < _LONG_LIMIT else None


def _quantize_vectors(
    rows: pa.Table | pa.RecordBatch, dimensions: int, scale: float
) -> np.ndarray:
    values = np.floor(flatten_list_column(rows["vector"])[0].astype(np.float64) * scale)
    if np.abs(values).max(initial=0) >= 2**_HALF_BITS:
        raise OverflowError(
            "A component is too large for exact distances; choose a smaller scale"
        )
    return values.astype(np.int64).reshape(-1, dimensions)


@dataclass(frozen=True)
class _EncodedBlock:
    """Dictionary-encoded vectors: component ``d`` of vector ``i`` is ``occurring[d][places[d, i]]``."""

    ids: pa.Array
    occurring: list[np.ndarray]
    places: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, vectors: np.ndarray) -> _EncodedBlock:
        dictionaries, codes = zip(
            *(np.unique(column, return_inverse=True) for column in vectors.T)
        )
        return cls(ids, list(dictionaries), np.array(codes, np.uint16))

    @classmethod
    def all_in(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[_EncodedBlock]:
        for batch in batches:
            for ids, values, offsets, codes in zip(*batch.columns):
                dictionaries = np.split(
                    values.values.to_numpy(), offsets.values.to_numpy()[1:-1]
                )
                yield cls(
                    ids.values,
                    dictionaries,
                    np.frombuffer(codes.as_buffer(), np.uint16).reshape(-1, len(ids)),
                )

    def to_arrow(self) -> pa.RecordBatch:
        offsets = lengths_to_offsets(list(map(len, self.occurring)))
        list_values = {
            "ids": self.ids,
            "occurring": np.concatenate(self.occurring),
            "bounds": offsets,
        }
        columns = {
            name: build_list_column(values, [0, len(values)])
            for name, values in list_values.items()
        }
        return pa.record_batch({**columns, "places": [self.places.tobytes()]})

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index (lowest on ties) and its squared distance."""
        clusters = np.zeros(len(self.ids), np.int32)
        distances = np.full(len(self.ids), _LONG_LIMIT - 1)
        for start in range(0, len(centroids), _CENTROIDS_PER_TABLE):
            distance_matrix = self._distances(
                centroids[start : start + _CENTROIDS_PER_TABLE]
            )
            nearest_idx = distance_matrix.argmin(axis=1)
            min_distances = distance_matrix[np.arange(len(nearest_idx)), nearest_idx]
            is_closer = min_distances < distances
            clusters[is_closer], distances[is_closer] = (
                start + nearest_idx[is_closer],
                min_distances[is_closer],
            )
        return clusters, distances

    def _distances(self, centroids: np.ndarray) -> np.ndarray:
        min_max = np.array([values[[0, -1]] for values in self.occurring]).T
        max_distance = sum(
            diff**2
            for diff in np.abs(min_max[:, None] - centroids).max(axis=(0, 1)).tolist()
        )
        if max_distance >= _LONG_LIMIT - 1:
            raise OverflowError(
                "The vectors lie too far apart for exact distances; choose a smaller scale"
            )
        dtype = np.int32 if max_distance < 2**31 else np.int64

        distances = np.zeros((len(self.ids), len(centroids)), dtype)
        for values, codes, components in zip(self.occurring, self.places, centroids.T):
            lookup_table = np.square(values[:, None] - components).astype(dtype)
            distances += lookup_table.take(codes, axis=0)
        return distances


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], dimensions: int, scale: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            rows = batch[start : start + BLOCK_ROWS]
            yield _EncodedBlock.of(
                rows["vec_id"], _quantize_vectors(rows, dimensions, scale)
            ).to_arrow()


def _assign_clusters(
    batches: Iterator[pa.RecordBatch], centroids: Broadcast
) -> Iterator[pa.RecordBatch]:
    for block in _EncodedBlock.all_in(batches):
        yield pa.record_batch(
            [block.ids, *block.nearest(centroids.value)],
            names=["vec_id", "cluster", "distance"],
        )


def _compute_cluster_sums(
    blocks: DataFrame, centroids: Broadcast
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each cluster's size, inertia and vector sum in one pass, as arbitrary-precision integers."""
    k, dimensions = centroids.value.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, 3 + dimensions), np.int64)
        for block in _EncodedBlock.all_in(batches):
            clusters, distances = block.nearest(centroids.value)
            # Sum the high and low 32 bits of the distances separately to avoid overflow within a task.
            high_low = np.divmod(distances, 2**_HALF_BITS)
            terms = np.array(
                [
                    np.ones_like(distances),
                    *high_low,
                    *map(np.take, block.occurring, block.places),
                ]
            )
            order = np.argsort(clusters)
            run_starts = np.flatnonzero(mark_run_starts(clusters[order]))
            sums[clusters[order[run_starts]]] += np.add.reduceat(
                terms.take(order, axis=1), run_starts, axis=1
            ).T
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch({"cell": nonzero_idx, "part": sums.ravel()[nonzero_idx]})

    partial_sums = blocks.mapInArrow(aggregate_partition, "cell long, part long")
    totals = (
        partial_sums.groupBy("cell")
        .agg(*named(total="sum(CAST(part AS DECIMAL(28, 0)))"))
        .toArrow()
    )
    sums = np.zeros((k, 3 + dimensions), object)
    sums.flat[totals["cell"].to_numpy()] = list(map(int, totals["total"].to_pylist()))
    return sums[:, 0], (sums[:, 1] << _HALF_BITS) + sums[:, 2], sums[:, 3:]
