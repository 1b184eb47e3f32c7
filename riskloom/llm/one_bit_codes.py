"""One-bit vector quantization with a random rotation, and nearest-neighbor search within a block of codes.

A vector's code is the sign bits of its rotated residual from its cell's centroid. Three scalars turn the inner product
of a code and a query into an unbiased cosine estimate with an error bound. Only vectors whose upper bound reaches
the k-th best exact cosine are reranked exactly. See Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with
a Theoretical Error Bound for Approximate Nearest Neighbor Search" (2024).

Codes stay bit-packed. Each query is quantized to small integers and expanded into one lookup table per code byte, so an
inner product is the sum of one table entry per byte.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import (
    build_binary_column,
    get_column_bytes,
    flatten_list_column,
)

# Lower-dimensional vectors are projected up to this many dimensions, since bounds from fewer bits prune too little.
MIN_BITS = 256
CODE_COLUMNS = "code binary, offset float, scale float, error float"
# Allows for rounding error in the float32 scalars.
ROUNDING_TOLERANCE = 1e-5

_QUERY_BATCH_SIZE = 256
_VECTOR_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 1024
# Table entries for this many bytes are accumulated in a uint8, whose range determines the query quantization step.
_BYTES_PER_SUM = 8
_NIBBLE_BITS = np.unpackbits(np.arange(16, dtype=np.uint8)[:, None], axis=1)[
    :, 4:
].astype(np.float32)


class Vectors:
    """Float64 vectors of equal dimension, each scaled by a power of two to prevent overflow in products."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        values = (
            flatten_list_column(rows["vector"])[0].astype(float).reshape(len(rows), -1)
        )
        self.ids = rows["vec_id"].to_numpy()
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))

    @property
    def directions(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def cosines(
        self, rows: np.ndarray, other: Vectors, other_rows: np.ndarray
    ) -> np.ndarray:
        # Unlike a matrix product, this rounds independently of row position, so identical vectors tie exactly.
        boundaries = range(_PAIR_BATCH_SIZE, len(rows), _PAIR_BATCH_SIZE)
        left_batches = (
            self.values.take(indices, axis=0) for indices in np.split(rows, boundaries)
        )
        right_batches = (
            other.values.take(indices, axis=0)
            for indices in np.split(other_rows, boundaries)
        )
        dot_products = [
            np.einsum("ij,ij->i", *pairs) for pairs in zip(left_batches, right_batches)
        ]
        return np.concatenate(dot_products) / (
            self.norms[rows] * other.norms[other_rows]
        )


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    n_bits = max(64 * math.ceil(dimensions / 64), MIN_BITS)
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_bits, dimensions))
    )[0].T


def encode(
    unit_vectors: np.ndarray, centroids: np.ndarray, rotation: np.ndarray
) -> dict[str, pa.Array]:
    """Quantize unit vectors into ``CODE_COLUMNS``, each relative to the corresponding row of ``centroids``."""
    residuals = unit_vectors - centroids
    n_bits = rotation.shape[1]
    rotated = residuals @ rotation
    squared_norm = (rotated * rotated).sum(axis=1)
    scale = squared_norm / np.maximum(np.abs(rotated).sum(axis=1), np.finfo(float).tiny)
    error = np.sqrt(np.maximum(n_bits * scale * scale - squared_norm, 0) / (n_bits - 1))
    scalars = {
        "offset": (residuals * centroids).sum(axis=1),
        "scale": scale,
        "error": error,
    }
    code = build_binary_column(
        np.packbits(rotated > 0, axis=1), np.arange(len(rotated) + 1)
    )
    return {
        "code": code,
        **{
            name: pa.array(values.astype(np.float32))
            for name, values in scalars.items()
        },
    }


class QuantizedBlock:
    """The vectors of one cell and their one-bit codes."""

    def __init__(self, rows: pa.Table, centroid: np.ndarray, rotation: np.ndarray):
        self.vectors = Vectors(rows)
        self._centre = centroid
        self._rotation = rotation
        self._bytes = (
            get_column_bytes(rows["code"])[0]
            .reshape(len(rows), -1)
            .T.astype(np.intp, order="C")
        )
        self._scale = rows["scale"].to_numpy()[:, None]
        self._scalars = np.column_stack(
            [
                rows["offset"],
                np.ones(len(rows), np.float32),
                rows["scale"],
                rows["error"],
            ]
        )

    def upper_bounds(self, unit_queries: np.ndarray, confidence: float) -> np.ndarray:
        """Return the estimated cosine plus ``confidence`` standard errors per (vector, query), using only the codes."""
        rotated = (unit_queries - self._centre) @ self._rotation
        bits_per_sum = 8 * _BYTES_PER_SUM
        max_group_sum = (
            np.abs(rotated)
            .reshape(len(rotated), -1, bits_per_sum)
            .sum(axis=2)
            .max(axis=1)
        )
        steps = np.maximum(max_group_sum, 1e-30) / (255 - bits_per_sum / 2)
        quantized = np.rint(rotated.T / steps).astype(np.float32, order="C")
        nibbles = quantized.reshape(-1, 2, 4, len(rotated))
        nibble_tables = (
            _NIBBLE_BITS @ nibbles - np.minimum(nibbles, 0).sum(axis=2, keepdims=True)
        ).astype(np.uint8)
        lookup_tables = (
            nibble_tables[:, 0, :, None] + nibble_tables[:, 1, None]
        ).reshape(-1, 256, len(rotated))

        # Table entries sum to the weight of the bits that match the query's signs, and the inner product is twice that
        # minus the total weight. Query quantization adds noise proportional to each vector's scale.
        scale_coef = steps * (
            confidence * math.sqrt(len(quantized) / 12) - np.abs(quantized).sum(axis=0)
        )
        error_coef = confidence * np.linalg.norm(rotated, axis=1)
        weights = np.array(
            [
                np.ones(len(rotated)),
                unit_queries @ self._centre + ROUNDING_TOLERANCE,
                scale_coef,
                error_coef,
            ],
            "f",
        )
        bounds = np.empty((len(self._scale), len(rotated)), np.float32)
        for start in range(0, len(bounds), _VECTOR_BATCH_SIZE):
            batch = slice(start, start + _VECTOR_BATCH_SIZE)
            bounds[batch] = self._agreement(lookup_tables, batch)
            bounds[batch] *= np.float32(2 * steps)
            bounds[batch] *= self._scale[batch]
            bounds[batch] += self._scalars[batch] @ weights
        return bounds

    def _agreement(self, lookup_tables: np.ndarray, batch: slice) -> np.ndarray:
        entries = (
            table.take(values, axis=0)
            for table, values in zip(lookup_tables, self._bytes[:, batch])
        )
        total = np.zeros((len(self._scale[batch]), lookup_tables.shape[2]), np.uint16)
        for partial_sum, *rest in zip(*[entries] * _BYTES_PER_SUM):
            for entry in rest:
                partial_sum += entry
            total += partial_sum
        return total

    def nearest(
        self, queries: Vectors, thresholds: np.ndarray, k: int, confidence: float
    ) -> list[np.ndarray]:
        """Return query indices, ids and cosines for up to ``k`` neighbors per query, by query and then nearest first.

        Self-matches and vectors with a cosine below the query's entry in ``thresholds`` are excluded.
        """
        results = []
        unit_queries = queries.directions
        thresholds = thresholds.copy()
        for start in range(0, len(thresholds), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            bounds, cutoffs = (
                self.upper_bounds(unit_queries[batch], confidence),
                thresholds[batch],
            )
            if np.isinf(cutoffs).any() and len(bounds) > 4 * k:
                # Use the maximum bound of each chunk to pick a few likely neighbors without sorting all vectors.
                seed_cutoffs = np.sort(
                    [chunk.max(axis=0) for chunk in np.array_split(bounds, 4 * k)],
                    axis=0,
                )[-2 * k]
                query_idx, _, cosines, ranks = self._rerank(
                    bounds >= seed_cutoffs, queries, start, thresholds, k
                )
                np.maximum.at(
                    thresholds, query_idx[ranks == k - 1], cosines[ranks == k - 1]
                )
                cutoffs = np.minimum(thresholds[batch], seed_cutoffs)
            results.append(
                self._rerank(
                    bounds >= cutoffs.astype(np.float32), queries, start, thresholds, k
                )[:3]
            )
        return list(map(np.concatenate, zip(*results)))

    def _rerank(
        self,
        candidate_mask: np.ndarray,
        queries: Vectors,
        start: int,
        thresholds: np.ndarray,
        k: int,
    ) -> list:
        """Return each query's top ``k`` candidates by exact cosine, with their zero-based ranks."""
        row_idx, query_idx = np.divmod(
            np.flatnonzero(candidate_mask), candidate_mask.shape[1]
        )
        is_not_self = self.vectors.ids[row_idx] != queries.ids[start + query_idx]
        row_idx, query_idx = row_idx[is_not_self], start + query_idx[is_not_self]
        ids = self.vectors.ids[row_idx]
        cosines = self.vectors.cosines(row_idx, queries, query_idx)
        eligible = np.flatnonzero(cosines >= thresholds[query_idx])
        order = eligible[
            np.lexsort((ids[eligible], -cosines[eligible], query_idx[eligible]))
        ]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        return [
            *(values[order[ranks < k]] for values in (query_idx, ids, cosines)),
            ranks[ranks < k],
        ]
