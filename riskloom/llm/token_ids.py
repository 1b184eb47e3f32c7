"""Encode batches of texts as token ids, using a cache to tokenize each distinct word only once."""

from __future__ import annotations

import re
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from riskloom.llm.batches import (
    build_binary_column,
    lengths_to_offsets,
    get_column_bytes,
)
from riskloom.llm.words import WHITE_SPACE

ID_TYPE = np.dtype("<u4")

# Word cache limits: the number of entries and the length of a cached word in bytes.
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 64
_WORDS_PER_CALL = 4096
_WORDS_PER_PHRASE = 32
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Printable ASCII, excluding spaces, commas and periods.
_SPLIT_SAFE_TOKEN_PATTERN = re.compile(r"[!-+\-/-~]+")


class TokenEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges across the last whitespace before a word, so texts are split
    there and between a letter and a period or comma, and the ids of the pieces are cached.
    Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._cuts_at_words = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                self._tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizer.alphabet()
            )
            and all(_is_split_safe(token) for token in added_tokens)
        )
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._cuts_at_words:
            return self._encode_whole(texts.to_pylist())

        data, text_offsets = get_column_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_idx = np.flatnonzero(data <= ord(" "))
        is_boundary[space_idx] = self._precedes_word(data, space_idx)
        punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[punct_idx] = (data[punct_idx - 1] >= ord("a")) & (
            data[punct_idx - 1] <= ord("z")
        )
        is_boundary[text_offsets - 1] = (
            False  # Trailing whitespace does not precede a word in the same text.
        )
        is_boundary[text_offsets] = True
        split_offsets = np.flatnonzero(is_boundary)

        words = build_binary_column(data, split_offsets).dictionary_encode()
        ids_by_word = pa.array(
            self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        id_bytes, word_offsets = get_column_bytes(ids_by_word.take(words.indices))
        return (
            id_bytes.view(ID_TYPE),
            word_offsets[np.searchsorted(split_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

    def _precedes_word(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            np.isin(data[positions], list(WHITE_SPACE))
            & self._opens_word[data.take(positions + 1, mode="clip")]
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        ids_by_word = list(map(self._known.get, words))
        cache_misses = [idx for idx, ids in enumerate(ids_by_word) if ids is None]
        for batch_start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[batch_start : batch_start + _WORDS_PER_CALL]
            for idx, ids in zip(
                batch_indices, self._tokenize([words[idx] for idx in batch_indices])
            ):
                ids_by_word[idx] = ids
        self._known.update(
            (words[idx], ids_by_word[idx])
            for idx in cache_misses
            if len(words[idx]) <= _MAX_CACHED_WORD_BYTES
        )
        if len(self._known) > _MAX_CACHED_WORDS:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS // 2))
        return ids_by_word

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each piece.

        For speed, pieces that start at the whitespace before a word are joined and encoded as phrases.
        """
        joined = b"".join(words)
        word_offsets = lengths_to_offsets(list(map(len, words)))
        continues_phrase = self._precedes_word(
            np.frombuffer(joined, np.uint8), word_offsets[:-1]
        ) & (np.diff(word_offsets) > 1)
        continues_phrase[::_WORDS_PER_PHRASE] = False
        phrase_offsets = [*word_offsets[:-1][~continues_phrase].tolist(), len(joined)]
        ids, _ = self._encode_whole(
            [
                joined[start:end].decode()
                for start, end in zip(phrase_offsets, phrase_offsets[1:])
            ]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        id_bytes = ids.tobytes()
        byte_offsets = (token_offsets * ID_TYPE.itemsize).tolist()
        return [
            id_bytes[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])
        ]


def _is_split_safe(token: AddedToken) -> bool:
    """Return True if an added token can neither span a split boundary nor consume adjacent whitespace."""
    return bool(_SPLIT_SAFE_TOKEN_PATTERN.fullmatch(token.content)) and not (
        token.lstrip or token.rstrip or token.single_word
    )
