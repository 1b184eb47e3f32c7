"""Build training sequences by power-of-two decomposition, without padding or crossing document boundaries.

Each document is split into as many maximum-length sequences as fit, then into one sequence per
set bit of the remaining length. Batches are sampled from equal-length buckets. See Pouransari et al.,
"Dataset Decomposition: Faster LLM Training with Variable Sequence Length Curriculum" (2024).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.draws import DEFAULT_SEED
from riskloom.llm.batches import (
    build_binary_column,
    lengths_to_offsets,
    get_parent_indices,
    split_batches_by_text_size,
)
from riskloom.llm.frames import select_texts
from riskloom.llm.token_ids import TokenEncoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SHARDS_PER_BUCKET = 2**16

_MAX_BUCKETS = 32
_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_ids binary"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into chunks with power-of-two lengths.

    ``tokenizer_file`` is the path to a ``tokenizers`` library file on the driver; it defaults to
    ``DEFAULT_TOKENIZER`` in the directory given by the ``TOKENIZER_DIR`` environment variable.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``doc_tokens`` and ``token_ids`` (encoded as little-endian unsigned 32-bit integers).

    A null or empty text gives one chunk containing only ``end_id``. Texts are never truncated. Rows with a null
    or duplicate id are processed normally. Other columns are ignored, and empty input gives an empty result.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or max_length.bit_length() > _MAX_BUCKETS
    ):
        raise ValueError(f"max_length must be a power of two below 2**{_MAX_BUCKETS}")
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TokenEncoder(tokenizer_json)
        for batch in split_batches_by_text_size(batches, 2 * 2**20):
            token_ids, offsets = encoder.encode(batch["text"])
            yield _pieces(
                batch["doc_id"],
                np.insert(token_ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                max_length,
            )

    return select_texts(docs, id_col, text_col).mapInArrow(chunk_partition, _SCHEMA)


def bucket_by_length(
    chunks: DataFrame, shards: int = SHARDS_PER_BUCKET, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each chunk its own sequence and bucket the sequences by length, in pseudorandom order.

    Sets ``bucket`` (log2 of the length), ``shard``, a unique ``sequence_id`` and the chunk's ``offset``
    in its sequence, which is always 0. Each bucket is split into ``shards`` shards to avoid skew, since the
    maximum-length bucket holds most of the corpus. The ids do not depend on input partitioning.
    """
    chunk_hash = F.xxhash64(F.lit(seed), "doc_id", "start")
    bucketed_df = chunks.withColumns(
        {
            "bucket": F.bit_count(F.col("length") - 1),
            "shard": F.pmod(chunk_hash, F.lit(shards)),
        }
    )
    shard_window = Window.partitionBy("bucket", "shard").orderBy(
        chunk_hash, "doc_id", "start", "doc_tokens"
    )
    row_idx = F.row_number().over(shard_window).cast("long") - 1
    sequence_id = (row_idx * shards + F.col("shard")) * _MAX_BUCKETS + F.col("bucket")
    return bucketed_df.withColumns(
        {"sequence_id": sequence_id, "offset": F.lit(0).cast("long")}
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> pa.RecordBatch:
    sizes = max_length >> np.arange(max_length.bit_length())
    chunks_per_size = doc_tokens[:, None] // sizes
    chunks_per_size[:, 1:] %= 2
    lengths = np.repeat(np.tile(sizes, len(doc_tokens)), chunks_per_size.ravel())
    doc_idx = get_parent_indices(chunks_per_size.sum(axis=1))
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": offsets[:-1] - lengths_to_offsets(doc_tokens)[doc_idx],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "token_ids": build_binary_column(token_ids, offsets),
        }
    )
