"""Exact membership tests against a large key set in Spark SQL, prefiltering the join with a blocked Bloom filter.

See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.execution import truncate_lineage
from riskloom.functions.sql import all_of, named, quote, with_columns
from riskloom.operators.lookup import join_lookup, row_size_expr

BITS_PER_KEY = 12
# The filter is broadcast, so cap its bit array at 32 MB. Above 22 million keys, more false positives reach the join.
MAX_BLOCKS = 2**19

_WORD_COLUMNS = [f"bloom_word_{index}" for index in range(8)]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A table of blocks of eight 64-bit words. Each key hashes to one block and sets one bit in each word."""

    table: DataFrame
    blocks: int

    @classmethod
    def of(cls, keys_df: DataFrame, key: str, num_bits: float) -> BlockedBloomFilter:
        num_blocks = min(
            max(math.ceil(num_bits / (64 * len(_WORD_COLUMNS))), 1), MAX_BLOCKS
        )
        word_aggs = {
            word: f"bit_or({_bit_mask_expr(index)})"
            for index, word in enumerate(_WORD_COLUMNS)
        }
        return cls(
            _with_bloom_hashes(keys_df, key, num_blocks)
            .groupBy("bloom_block")
            .agg(*named(**word_aggs)),
            num_blocks,
        )

    def probe(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``maybe_listed``, which is true for every key in the filter and for occasional false positives."""
        joined_df = _with_bloom_hashes(df, key, self.blocks).join(
            F.broadcast(self.table), "bloom_block", "left"
        )
        all_bits_set = all_of(
            f"(coalesce({word}, 0) & {_bit_mask_expr(index)}) != 0"
            for index, word in enumerate(_WORD_COLUMNS)
        )
        return joined_df.selectExpr(
            *map(quote, df.columns), f"{all_bits_set} AS maybe_listed"
        )


def flag_matching_keys(
    df: DataFrame, keys_df: DataFrame, key: str, bits_per_key: float = BITS_PER_KEY
) -> DataFrame:
    """Add ``listed``, which is true when the ``key`` column has a match in ``keys_df``. Null keys never match.

    Only rows that pass the Bloom filter reach the hash join, which handles skewed keys itself.
    """
    lookup_df = truncate_lineage(
        keys_df.select(quote(key)).dropna().distinct().withColumn("listed", F.lit(True))
    )
    num_keys, lookup_size = lookup_df.selectExpr(
        "count(1)", f"coalesce(sum({row_size_expr(lookup_df)}), 0)"
    ).first()
    probed_df = BlockedBloomFilter.of(lookup_df, key, num_keys * bits_per_key).probe(
        df, key
    )
    joined_df = join_lookup(
        probed_df.filter("maybe_listed"),
        lookup_df,
        [key],
        lookup_size,
        shuffle_join="shuffle_hash",
    )
    combined_df = joined_df.unionByName(
        probed_df.filter("NOT maybe_listed"), allowMissingColumns=True
    )
    return combined_df.fillna({"listed": False}).drop("maybe_listed")


def _with_bloom_hashes(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    key_expr = quote(key)
    return with_columns(
        df,
        bloom_block=f"pmod(xxhash64({key_expr}), {num_blocks})",
        bloom_bits=f"xxhash64(1, {key_expr})",
    )


def _bit_mask_expr(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(bloom_bits, {6 * word_index}) & 63))"
