"""Grouping keys for multi-stage aggregation of counts across many text blocks.

An all-to-all shuffle from blocks to key ranges would produce a row count quadratic in the corpus size, and every range
would receive rows from every block. Instead, blocks and ranges share an ID space, and each hop sets one digit of the
node ID to match the destination. Counts are summed after every hop, as in a tree aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import SparkSession

from riskloom.sources.bucketed import MAX_BUCKETS

# Maximum fan-out and fan-in of a node in a single hop.
MAX_FAN_OUT = 512
NODES_PER_TASK = 4


@dataclass(frozen=True)
class MultiHopRouter:
    """Routes between nodes whose IDs have ``hops`` digits in base ``fan_out``."""

    fan_out: int
    hops: int

    @classmethod
    def among(cls, num_blocks: int) -> MultiHopRouter:
        """Create a router with at least one node per block, minimizing the hop count and then the node count."""
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= num_blocks)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= num_blocks), hops
        )

    @property
    def nodes(self) -> int:
        return self.fan_out**self.hops

    def tasks(self, spark: SparkSession) -> int:
        return min(
            max(self.nodes // NODES_PER_TASK, spark.sparkContext.defaultParallelism),
            self.nodes,
            MAX_BUCKETS,
        )

    def is_last(self, hop: int) -> bool:
        return hop == self.hops - 1

    def digit(self, numbers: np.ndarray | int, hop: int) -> np.ndarray | int:
        """Return the node ID digit set by the given hop, starting with the most significant."""
        return (
            numbers // self._unit(hop) - numbers // self._unit(hop - 1) * self.fan_out
        )

    def next_stop(self, sender: int, destinations: np.ndarray, hop: int) -> np.ndarray:
        return sender + (
            self.digit(destinations, hop) - self.digit(sender, hop)
        ) * self._unit(hop)

    def _unit(self, hop: int) -> int:
        return self.fan_out ** (self.hops - 1 - hop)
