"""Paragraph and sliding-window hashing over batches of texts, for substring deduplication."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.support import arrays
from ledgerloom.llm.support.words import Words, split_lines


@dataclass(frozen=True)
class WordSpans:
    """Word spans as parallel arrays: `text` index, `first` word offset in the batch, `size` and hash `key`."""

    text: np.ndarray
    first: np.ndarray
    size: np.ndarray
    key: np.ndarray


@dataclass(frozen=True)
class HashedTexts:
    """Word hashes for a batch of texts, with the word offsets of each line and each text."""

    hashes: np.ndarray
    line_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedTexts":
        lines, offsets = split_lines(texts)
        words = Words.of(lines)
        return cls(words.hashes(), words.offsets, words.offsets[offsets])

    def paragraphs(self, min_words: int, min_text_words: int) -> WordSpans:
        """Return lines or merged short lines with at least `min_words`, or `min_text_words` if they span a whole text.

        Short lines are merged up to the next blank line. Spans that are still too short are merged across blank lines.
        """
        blank_offsets = self.line_offsets[:-1][np.diff(self.line_offsets) == 0]
        block_offsets = _merge_short_spans(
            self.line_offsets,
            min_words,
            np.concatenate([self.text_offsets, blank_offsets]),
        )
        offsets = _merge_short_spans(block_offsets, min_words, self.text_offsets)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        keys = arrays.list_hashes(self.hashes, offsets)
        text_indices = np.searchsorted(self.text_offsets, starts, "right") - 1
        mask = sizes >= np.where(
            sizes == np.diff(self.text_offsets)[text_indices], min_text_words, min_words
        )
        return WordSpans(
            text_indices[mask], starts[mask], sizes[mask], keys[mask].view(np.int64)
        )

    def windows(self, width: int) -> WordSpans:
        """Return each text's `width`-word sliding windows, ignoring line breaks. A shorter non-blank text is one window."""
        word_counts = np.diff(self.text_offsets)
        counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = arrays.concat_ranges(self.text_offsets[:-1], counts)
        sizes = np.repeat(np.minimum(word_counts, width), counts)
        keys = np.empty(len(starts), np.uint64)
        is_short = sizes < width
        keys[~is_short] = arrays.rolling_hashes(self.hashes, width)[starts[~is_short]]
        short_text_hashes = self.hashes[
            arrays.concat_ranges(starts[is_short], sizes[is_short])
        ]
        keys[is_short] = arrays.list_hashes(
            short_text_hashes, arrays.sizes_to_offsets(sizes[is_short])
        )
        return WordSpans(
            np.repeat(np.arange(len(counts)), counts),
            starts,
            sizes,
            keys.view(np.int64),
        )

    def shingles(self, spans: WordSpans, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each span's `width`-word shingles and the per-span offsets."""
        counts = spans.size - width + 1
        hashes = arrays.rolling_hashes(self.hashes, width)[
            arrays.concat_ranges(spans.first, counts)
        ]
        return hashes.view(np.int64), arrays.sizes_to_offsets(counts)

    def anchors(self, windows: WordSpans, width: int, shingle_width: int) -> np.ndarray:
        """Return each window's anchor, the MinHash of its shingles.

        Identical windows share an anchor, as do most adjacent windows. A window shorter than `width` has no
        adjacent windows and uses its key as the anchor.
        """
        minima = arrays.rolling_hashes(self.hashes, shingle_width)
        covered = 1
        n_shingles = width - shingle_width + 1
        while covered < n_shingles:
            step = min(covered, n_shingles - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        anchors = windows.key.copy()
        is_full_width = windows.size == width
        anchors[is_full_width] = minima[windows.first[is_full_width]].view(np.int64)
        return anchors

    def anchored_windows(
        self, width: int, shingle_width: int, anchors: pa.ListArray
    ) -> WordSpans:
        """Return the windows whose anchor appears in their text's `anchors` list."""
        windows = self.windows(width)
        mask = is_in_list(
            self.anchors(windows, width, shingle_width), windows.text, anchors
        )
        return WordSpans(
            windows.text[mask],
            windows.first[mask],
            windows.size[mask],
            windows.key[mask],
        )

    def cover(self, spans: WordSpans, selected: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by any selected span."""
        bounds = (spans.first[selected], (spans.first + spans.size)[selected])
        start_counts, end_counts = (
            np.bincount(positions, minlength=len(self.hashes) + 1)
            for positions in bounds
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0


def distinct_lists(
    values: np.ndarray, list_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group `values` into `n_lists` deduplicated lists by `list_indices`, which must be sorted."""
    keys = arrays.mix64(values, list_indices)
    run_starts = arrays.run_offsets(keys)[:-1]
    first_indices = run_starts[arrays.is_first_occurrence(keys[run_starts])]
    return arrays.to_lists(
        values[first_indices],
        np.searchsorted(list_indices[first_indices], np.arange(n_lists + 1)),
    )


def is_in_list(
    values: np.ndarray, list_indices: np.ndarray, lists: pa.ListArray
) -> np.ndarray:
    """Return whether each value appears in the list selected by its entry in `list_indices`."""
    list_values, offsets = arrays.from_lists(lists)
    is_member = pc.is_in(
        arrays.mix64(values, list_indices),
        pa.array(arrays.mix64(list_values, arrays.parent_indices(offsets))),
    )
    return is_member.to_numpy(zero_copy_only=False)


def _merge_short_spans(
    offsets: np.ndarray, min_words: int, boundaries: np.ndarray
) -> np.ndarray:
    """Return the offsets after merging adjacent spans shorter than `min_words`, without crossing `boundaries`."""
    long_spans = np.flatnonzero(np.diff(offsets) >= min_words)
    return np.unique(
        np.concatenate([boundaries, offsets[long_spans], offsets[long_spans + 1]])
    )
