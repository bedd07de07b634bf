"""Split texts into words and lines, processing a few megabytes at a time."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

from ledgerloom.llm.support.arrays import sizes_to_offsets, slice_by_size, list_sums

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Bytes of text that a task processes at once. A larger text gets its own slice and is never split.
SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text `i` has the words `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty string.
        is_nonempty = codes != pc.index(encoded.dictionary, "").as_py()
        return cls(
            encoded.dictionary,
            codes[is_nonempty],
            sizes_to_offsets(list_sums(is_nonempty, word_lists.offsets.to_numpy())),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        word_bytes = to_list(self.distinct.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def each(self, values_by_code: pa.Array) -> np.ndarray:
        """Map values computed once per distinct word to every occurrence of that word."""
        return values_by_code.to_numpy(zero_copy_only=False)[self.codes]


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines of all texts and each text's offset into them."""
    line_lists = pc.split_pattern(texts, "\n")
    return line_lists.flatten(), line_lists.offsets.to_numpy()


def to_list(strings: pa.Array) -> list:
    """Convert an Arrow array to a Python list, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def sanitize_text(text_col: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text_col), lit("")).alias("text")


def word_count(text_col: Column | str = "text") -> Column:
    """Count words in the JVM, returning 0 for null text."""
    return coalesce(regexp_count(text_col, lit(WORD.pattern)), lit(0)).cast("long")


def limit_batch_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the size of their `text` column to `SLICE_BYTES`."""
    _release_idle_memory()
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _text_slices(batch["text"])
    )


def map_texts(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    text_col: Column | str = "text",
) -> Column:
    """Apply `func` as an iterator Arrow UDF to slices of `sanitize_text` output. It must yield one array per slice."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_idle_memory()
        return func(
            texts[row_slice] for texts in batches for row_slice in _text_slices(texts)
        )

    return arrow_udf(map_slices, return_type)(sanitize_text(text_col))


def apply_text_edits(
    edit_func: Callable[[str, list], str], edits_col: str, text_col: str = "text"
) -> Column:
    """Apply `edit_func(text, edits)` to rows with a non-empty `edits_col` array, leaving other texts unchanged."""

    def apply_edits(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        has_edits = pc.greater(edit_lists.value_lengths().fill_null(0), 0)
        original_texts = (
            raw.decode(errors="replace")
            for raw in to_list(texts.filter(has_edits).cast(pa.large_binary()))
        )
        edited_texts = list(
            map(edit_func, original_texts, edit_lists.filter(has_edits).to_pylist())
        )
        return pc.replace_with_mask(
            texts, has_edits, pa.array(edited_texts, texts.type)
        )

    return arrow_udf(apply_edits, "string")(text_col, edits_col)


def _release_idle_memory() -> None:
    """Release unused memory from both Arrow memory pools.

    In a reused worker, each allocator retains memory freed by earlier tasks, which the other cannot use.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _text_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
