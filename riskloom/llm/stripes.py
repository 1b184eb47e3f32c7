"""Count n-grams with the stripes pattern: each prefix maps to the counts of the words that follow it.

See Lin and Dyer, "Data-Intensive Text Processing with MapReduce" (2010), section 3.2. The end of a text segment
counts as a next word, so a stripe sums to the frequency of its prefix.

Each block of texts is pre-aggregated into stripes, which are shuffled as one payload per reducer (the ``merger``
column) and summed elementwise. There are as many reducers as blocks, and a ``MultiHopRouter`` limits each reducer's
fan-in to a few hundred senders. Stripes of hot prefixes grow with the vocabulary, so they are sharded across several
reducers by next word.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    get_parent_indices,
    mark_run_starts,
    to_single_chunk,
    split_batches_by_text_size,
)
from riskloom.llm.relay import MultiHopRouter
from riskloom.llm.words import string_hashes

BLOCK_BYTES = 3 * 2**20
# Fraction of texts sampled to detect hot keys. This affects only partitioning, never the counts.
HOT_KEY_SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 100_000
# A hot-key shard holds one entry per this many bytes of a block, about a tenth of a reducer's load.
BYTES_PER_SHARD_ENTRY = 48

SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_END_TOKEN = "\n"
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + SEGMENT_DELIMITERS,
    string.ascii_lowercase.encode()
    + b" "
    + _END_TOKEN.encode() * len(SEGMENT_DELIMITERS),
)
# Key format: the language, a tab, then each prefix word preceded by a space. Words never contain tabs or spaces.
_KEY_PATTERN = r"(?s)\A(.*)\t ?([^\t]*)\z"
_PAYLOAD_SCHEMA = "merger int, stripes binary"
_FREQUENT_SCHEMA = "key string, total long, next map<string, long>"


def compute_frequent_stripes(
    texts_df: DataFrame, max_words: int, min_count: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compute the stripes of all prefixes shorter than ``max_words`` words from non-null ``lang`` and ``text``.

    Returns ``lang``, ``prefix``, its ``total`` frequency, and ``next``, which maps the words that follow it at least
    ``min_count`` times to their counts. Rarer prefixes may be omitted. A sharded stripe spans several rows with
    disjoint words and partial totals that must be summed. The empty prefix has only a total, the overall word count.
    """
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 1
    )
    router = MultiHopRouter.among(math.ceil(total_bytes / block_bytes))
    sample_fraction = min(
        max(HOT_KEY_SAMPLE_FRACTION, block_bytes / total_bytes / 4), 1.0
    )
    partitioner = _StripePartitioner(
        router, *_find_hot_keys(texts_df, max_words, block_bytes, sample_fraction)
    )

    def aggregate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_text_size(batches, block_bytes):
            # Route by partition rather than by block, so routing stays deterministic across task retries.
            sender = block["partition"][0].as_py() % router.nodes
            yield partitioner.parcels(count_stripes(block, max_words), sender, hop=0)

    def reduce_payloads(payloads: pa.Table, hop: int) -> pa.Table:
        stripes = merge_stripes(
            pa.concat_tables(map(_deserialize_stripes, payloads["stripes"]))
        )
        if hop == router.hops:
            return pa.table(
                _filter_frequent(
                    stripes, partitioner.shards_of(stripes)[1] > 1, min_count
                )
            )
        return pa.table(
            partitioner.parcels(stripes, payloads["merger"][0].as_py(), hop)
        )

    def shuffle_and_reduce(payloads_df: DataFrame, hop: int) -> DataFrame:
        reduce_fn = partial(reduce_payloads, hop=hop)
        schema = _FREQUENT_SCHEMA if hop == router.hops else _PAYLOAD_SCHEMA
        return (
            payloads_df.repartitionById(num_partitions, "merger")
            .groupBy("merger")
            .applyInArrow(lambda group: reduce_fn(group), schema)
        )

    num_partitions = router.tasks(texts_df.sparkSession)
    stripes_df = texts_df.withColumn("partition", F.spark_partition_id()).mapInArrow(
        aggregate_blocks, _PAYLOAD_SCHEMA
    )
    for hop in range(1, router.hops + 1):
        stripes_df = shuffle_and_reduce(stripes_df, hop)
    lang, prefix = (
        F.regexp_extract("key", _KEY_PATTERN, group_idx) for group_idx in (1, 2)
    )
    return stripes_df.select(
        lang.alias("lang"), prefix.alias("prefix"), "total", "next"
    )


def count_stripes(block: pa.RecordBatch, max_words: int) -> pa.RecordBatch:
    """Count the n-grams in a block of texts and return them as (``key``, ``next``) stripes."""
    padded_end_token = f" {_END_TOKEN} ".encode()
    normalized = [
        text.translate(_NORMALIZATION_TABLE)
        for text in block["text"].cast(pa.binary()).to_pylist()
    ]
    tokens = pc.split_pattern(
        pa.array(
            [
                text.replace(_END_TOKEN.encode(), padded_end_token) + padded_end_token
                for text in normalized
            ]
        ),
        " ",
    )
    is_token = pc.not_equal(pc.binary_length(tokens.values), 0)
    word_ids, words = _dictionary_encode(
        tokens.values.filter(is_token).view(pa.string())
    )
    lang_ids, langs = _dictionary_encode(block["lang"].cast(pa.string()))
    end_id = word_ids[-1]

    # For each occurrence of a prefix, ``positions`` holds the index of the next word and ``key_ids`` the prefix id.
    positions = np.flatnonzero(word_ids != end_id)
    key_ids = lang_ids[
        pc.list_parent_indices(tokens).filter(is_token).to_numpy()[positions]
    ]
    keys = pc.binary_join_element_wise(langs, "", "\t")
    stripe_batches = [
        _entries_to_stripes(
            keys, words, *np.unique(key_ids << 32 | end_id, return_counts=True)
        )
    ]
    for prefix_len in range(max_words):
        entries, entry_ids, counts = np.unique(
            key_ids << 32 | word_ids[positions], return_inverse=True, return_counts=True
        )
        if prefix_len:
            stripe_batches.append(_entries_to_stripes(keys, words, entries, counts))
        if prefix_len < max_words - 1:
            can_extend = word_ids[positions] != end_id
            keys = pc.binary_join_element_wise(
                keys.take(entries >> 32), words.take(entries & 0xFFFFFFFF), " "
            )
            positions = positions[can_extend] + 1
            key_ids = entry_ids[can_extend]
    return pa.concat_batches(stripe_batches)


def merge_stripes(stripes: pa.Table) -> pa.RecordBatch:
    """Merge stripes with the same key by summing their counts per word."""
    stripe_idx, next_words, counts = _flatten_stripes(stripes)
    key_ids, keys = _dictionary_encode(to_single_chunk(stripes["key"]))
    word_ids, words = _dictionary_encode(next_words)
    entries = key_ids[stripe_idx] << 32 | word_ids
    order = np.argsort(entries)
    group_starts = np.flatnonzero(mark_run_starts(entries[order]))
    return _entries_to_stripes(
        keys,
        words,
        entries[order[group_starts]],
        np.add.reduceat(counts[order], group_starts),
    )


@dataclass(frozen=True)
class _StripePartitioner:
    """Assigns counts to reducers. ``crowded`` holds the hot-key hashes and ``shards`` their shard counts."""

    relay: MultiHopRouter
    crowded: pd.Index
    shards: np.ndarray

    def shards_of(self, stripes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each stripe's key hash and shard count."""
        hashes = _hashes(stripes["key"])
        return hashes, np.append(self.shards, 1)[self.crowded.get_indexer(hashes)]

    def parcels(self, stripes: pa.RecordBatch, sender: int, hop: int) -> pa.RecordBatch:
        """Partition the stripes by next-hop reducer and serialize one payload per reducer."""
        stripe_idx, words, counts = _flatten_stripes(stripes)
        routing_keys, num_shards = (
            values[stripe_idx] for values in self.shards_of(stripes)
        )
        sharded_idx = np.flatnonzero(num_shards > 1)
        routing_keys[sharded_idx] += (
            _hashes(words.take(sharded_idx)) % num_shards[sharded_idx]
        )

        digits = self.relay.digit(routing_keys, hop).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        stripe_starts = np.flatnonzero(
            mark_run_starts(digits[order], stripe_idx[order])
        )
        sorted_stripes = _build_stripe_batch(
            stripes["key"].take(stripe_idx[order[stripe_starts]]),
            stripe_starts,
            words.take(order),
            counts[order],
        )

        _, payload_starts, payload_lengths = np.unique(
            digits[order[stripe_starts]], return_index=True, return_counts=True
        )
        payloads = pa.array(
            map(
                _serialize_stripes,
                map(sorted_stripes.slice, payload_starts, payload_lengths),
            ),
            pa.binary(),
        )
        reducer_ids = self.relay.next_stop(
            sender, routing_keys[order[stripe_starts[payload_starts]]], hop
        )
        return pa.record_batch(
            {"merger": reducer_ids.astype(np.int32), "stripes": payloads}
        )


def _find_hot_keys(
    texts_df: DataFrame, max_words: int, block_bytes: int, sample_fraction: float
) -> tuple[pd.Index, np.ndarray]:
    """Return the hashes of keys whose stripes would overload one reducer, and the number of shards each needs."""

    def measure_stripe_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_text_size(batches, block_bytes):
            stripes = count_stripes(block, max_words)
            num_entries = np.diff(stripes["next"].offsets.to_numpy())
            yield pa.record_batch(
                {"hash": _hashes(stripes["key"]), "entries": num_entries}
            ).filter(num_entries > 2)

    num_shards = F.ceil(
        F.sum("entries") / sample_fraction / (block_bytes / BYTES_PER_SHARD_ENTRY)
    ).alias("shards")
    shard_counts_df = (
        texts_df.sample(sample_fraction, seed=0)
        .mapInArrow(measure_stripe_sizes, "hash long, entries int")
        .groupBy("hash")
        .agg(num_shards)
    )
    hot_keys = (
        shard_counts_df.where("shards > 1")
        .orderBy(F.desc("shards"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return pd.Index(hot_keys["hash"].to_numpy()), hot_keys["shards"].to_numpy()


def _filter_frequent(
    stripes: pa.RecordBatch, is_shard: np.ndarray, min_count: int
) -> pa.RecordBatch:
    """Compute stripe totals, then drop stripes and words below ``min_count``.

    Shards are always kept because their totals are partial.
    """
    stripe_idx, words, counts = _flatten_stripes(stripes)
    totals = np.add.reduceat(counts, np.flatnonzero(mark_run_starts(stripe_idx)))
    retained_idx = np.flatnonzero((totals >= min_count) | is_shard)
    frequent_idx = np.flatnonzero(
        (counts >= min_count)
        & pc.not_equal(words, _END_TOKEN).to_numpy(zero_copy_only=False)
    )
    stripe_starts = np.searchsorted(stripe_idx[frequent_idx], retained_idx)
    pruned = _build_stripe_batch(
        stripes["key"].take(retained_idx),
        stripe_starts,
        words.take(frequent_idx),
        counts[frequent_idx],
    )
    return pruned.add_column(1, "total", pa.array(totals[retained_idx]))


def _entries_to_stripes(
    keys: pa.Array, words: pa.Array, entries: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Build stripes from sorted entries, each packed as ``key_id << 32 | word_id``."""
    stripe_starts = np.flatnonzero(mark_run_starts(entries >> 32))
    return _build_stripe_batch(
        keys.take(entries[stripe_starts] >> 32),
        stripe_starts,
        words.take(entries & 0xFFFFFFFF),
        counts,
    )


def _build_stripe_batch(
    keys: pa.Array, stripe_starts: np.ndarray, words: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    offsets = pa.array(np.append(stripe_starts, len(words)), pa.int32())
    return pa.record_batch(
        {"key": keys, "next": pa.MapArray.from_arrays(offsets, words, pa.array(counts))}
    )


def _flatten_stripes(
    stripes: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the stripe index, word and count of every stripe entry."""
    count_maps = to_single_chunk(stripes["next"])
    offsets = count_maps.offsets.to_numpy()
    entry_slice = slice(offsets[0], offsets[-1])
    return (
        get_parent_indices(np.diff(offsets)),
        count_maps.keys[entry_slice],
        count_maps.items[entry_slice].to_numpy(),
    )


def _dictionary_encode(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _hashes(strings: pa.Array) -> np.ndarray:
    return (string_hashes(strings) >> np.uint64(2)).view(np.int64)


def _serialize_stripes(stripes: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, stripes.schema, options=options) as writer:
        writer.write(stripes)
    return sink.getvalue().to_pybytes()


def _deserialize_stripes(parcel: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        parcel.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
