"""Encode texts as token ids, using a cache to avoid tokenizing the same word repeatedly."""

import os
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from ledgerloom.llm.support.arrays import from_lists, to_lists
from ledgerloom.llm.support.words import Words, to_list

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The cache is cleared once it exceeds either of these limits.
CACHED_WORDS = 1_200_000
MAX_CACHED_IDS = 8_000_000

# Uncached words are encoded as a single text, with a rare separator marking the boundaries between their ids.
WORDS_PER_CALL = 256
WORD_SEPARATOR = "^"

# Words that a word-level tokenizer passes to its model unchanged.
PLAIN_WORD_PATTERN = r"^[a-z]+$"

# Detects whether a tokenizer is sensitive to whitespace, case or context across word boundaries.
PROBE_TEXT = " It's  New York,\n\n12 34\tÉTÉ\x0b(a)\x0c.\r\n. ́e ΟΔΟΣ. etc., The quick brown fox jumps over a lazy dog. "

BatchEncoder = Callable[[pa.Array], pa.ListArray]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {name} on every machine."
        )
    return os.path.join(directory, name)


@dataclass(frozen=True)
class Encoding:
    """A `tokenizers` file accessible to every executor, and the end-of-document token id.

    No other special tokens are added, and special token strings in the input are encoded as ordinary text.
    """

    path: str
    end_id: int

    def id_type(self) -> str:
        """Return the narrowest little-endian NumPy dtype that can hold every token id."""
        return (
            "<u2"
            if max(self.end_id, *self._tokenizer().get_vocab().values()) < 2**16
            else "<u4"
        )

    def load(self) -> BatchEncoder:
        """Return a batch encoder with its own cache. Its output matches encoding each text as a whole."""
        tokenizer = self._tokenizer()
        probe = pa.array([PROBE_TEXT])
        word_encoder = _WordEncoder(tokenizer)
        text_encoder = partial(_encode_texts, tokenizer)
        encoder = (
            word_encoder if word_encoder(probe) == text_encoder(probe) else text_encoder
        )

        def encode(texts: pa.Array) -> pa.ListArray:
            ids, offsets = from_lists(encoder(texts))
            return to_lists(
                np.insert(ids, offsets[1:], self.end_id),
                offsets + np.arange(len(offsets)),
            )

        return encode

    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so tokenizer parallelism is not needed.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class WordEncodingCache:
    """Caches the token ids of recently seen words for one or more encoders."""

    def __init__(self, *encoders: BatchEncoder):
        self._encoders = encoders
        self._clear()

    def encode(self, words: Words) -> list[pa.ListArray]:
        """Return one array per encoder, holding the concatenated token ids of each text's words."""
        if len(self._words) > CACHED_WORDS or len(self._ids[0].values) > MAX_CACHED_IDS:
            self._clear()
        # Probe the batch's small set of words with the cached words, so the cache needs no hash table of its own.
        distinct_words = words.distinct.cast(pa.string())
        cache_indices = np.full(len(words.distinct), -1)
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        if len(uncached_words := distinct_words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(uncached_words)
            )
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._ids = [
                pa.concat_arrays([ids, encode(uncached_words)])
                for ids, encode in zip(self._ids, self._encoders)
            ]
        return [
            _gather_ids_by_text(words, ids.take(cache_indices)) for ids in self._ids
        ]

    def _clear(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = [pa.array([], TOKEN_IDS_TYPE) for _ in self._encoders]


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each list of token ids, serialized as little-endian unsigned 32-bit integers."""
    ids_uint32 = ids.astype("<u4")
    return np.array(
        [
            zlib.crc32(ids_uint32[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ],
        np.int64,
    )


class _WordEncoder:
    """Encodes texts word by word, for tokenizers that ignore whitespace and case and split on punctuation."""

    def __init__(self, tokenizer: Tokenizer):
        self._full = tokenizer
        self._model_only = Tokenizer(tokenizer.model)
        self._model_only.pre_tokenizer = WhitespaceSplit()
        self._cache = WordEncodingCache(self._encode_new)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts)
        return _gather_ids_by_text(
            words, self._cache.encode(Words.of(_normalize_words(words.distinct)))[0]
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words. Plain words need no normalization or splitting, which cost more than the model itself."""
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded_chunks = _encode_words(self._full, words.filter(~is_plain))
        encoded_chunks += _encode_words(self._model_only, words.filter(is_plain))
        return pa.concat_arrays(encoded_chunks).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase ASCII words and insert a space between a letter and a trailing period or comma."""
    lowercased = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
    spaced = pc.utf8_replace_slice(lowercased, -1, -1, " ")
    return pc.if_else(
        pc.match_substring_regex(lowercased, r"[a-z][.,]$"), spaced, lowercased
    )


def _gather_ids_by_text(words: Words, ids_by_code: pa.ListArray) -> pa.ListArray:
    ids = ids_by_code.take(words.codes)
    return to_lists(ids.values, ids.offsets.to_numpy()[words.offsets])


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(to_list(texts), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> list[pa.ListArray]:
    """Return the same token ids as `_encode_texts`, in chunks and with far fewer tokenizer calls."""
    separator_ids = _encode_texts(
        tokenizer, pa.array([WORD_SEPARATOR])
    ).values.to_numpy()
    encoded_chunks = []
    for start in range(0, len(words), WORDS_PER_CALL):
        chunk = words[start : start + WORDS_PER_CALL]
        ids = _encode_texts(
            tokenizer, pa.array([f" {WORD_SEPARATOR} ".join(["", *to_list(chunk), ""])])
        ).values.to_numpy()
        separator_positions = (
            np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else ()
        )
        if len(separator_positions) == len(chunk) + 1:
            encoded_chunks.append(
                to_lists(
                    np.delete(ids, separator_positions),
                    separator_positions - np.arange(len(separator_positions)),
                )
            )
        else:
            encoded_chunks.append(_encode_texts(tokenizer, chunk))
    return encoded_chunks
