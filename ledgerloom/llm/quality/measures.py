"""Document-level quality metrics: word, symbol and repetition counts, dominant script and token statistics."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from ledgerloom.llm.quality.vocabularies import Vocabulary
from ledgerloom.llm.support.arrays import (
    factorize,
    from_lists,
    is_first_occurrence,
    parent_indices,
    concat_ranges,
    run_offsets,
    list_sums,
)
from ledgerloom.llm.support.words import Words, map_texts, split_lines, to_list
from ledgerloom.llm.tokens.encoding import WordEncodingCache

QUALITY_METRICS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "script": "string",
    "n_tokens": "long",
    "chars_per_token": "double",
    "fallback_share": "double",
    "token_entropy": "double",
}
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Unicode scripts to detect. Japanese kana count as Han, and all remaining letters as Other.
SCRIPTS = (
    "Other",
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Bengali",
    "Thai",
    "Hangul",
    "Han",
)
# All letters are within the first four Unicode planes.
LETTER_CODE_POINT_LIMIT = 0x40000


def quality_metrics(text: Column | str, vocabulary_paths: Sequence[str]) -> Column:
    """Return a struct column containing the `QUALITY_METRICS`.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words in
    repeated trigrams. `script` is the most frequent script, or null if there are no letters. Token metrics are
    averaged across the vocabularies and are 0 if the text is null or has no words. Entropy is in bits.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in QUALITY_METRICS.items()
    )
    return map_texts(partial(_compute_metrics, vocabulary_paths), schema, text)


def _compute_metrics(
    vocabulary_paths: Sequence[str], slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    vocabularies = list(map(Vocabulary.load, vocabulary_paths))
    char_classes = _character_classes()
    cache = WordEncodingCache(*[vocabulary.encode for vocabulary in vocabularies])
    for texts in slices:
        words = Words.of(texts)
        word_chars = list_sums(
            words.each(pc.utf8_length(words.distinct)), words.offsets
        )
        symbol_counts, scripts = _symbols_and_scripts(texts, char_classes)
        token_counts, fallback_counts, entropy = np.mean(
            list(map(_compute_token_stats, vocabularies, cache.encode(words))), axis=0
        )
        per_token_ratios = [
            count / np.maximum(token_counts, 1)
            for count in (word_chars, fallback_counts)
        ]
        counts = [
            words.counts,
            word_chars,
            symbol_counts,
            _count_duplicate_lines(texts),
            _count_repeated_words(words),
        ]
        yield pa.StructArray.from_arrays(
            [
                *counts,
                scripts,
                token_counts.astype(np.int64),
                *per_token_ratios,
                entropy,
            ],
            QUALITY_METRICS,
        )


def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to class: 1 for symbols, 2 and up for letters in `SCRIPTS`, else 0."""
    script_patterns = {script: rf"[\p{{L}}&&\p{{{script}}}]" for script in SCRIPTS}
    script_patterns |= {"Other": r"\p{L}", "Han": r"[\p{Han}\p{Hiragana}\p{Katakana}]"}
    all_chars = (
        np.arange(LETTER_CODE_POINT_LIMIT, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.zeros(LETTER_CODE_POINT_LIMIT, np.uint8)
    for class_id, pattern in enumerate([SYMBOL_PATTERN, *script_patterns.values()], 1):
        for match in regex.finditer(f"{pattern}+", all_chars, regex.VERSION1):
            char_classes[match.start() : match.end()] = class_id
    return char_classes


def _symbols_and_scripts(
    texts: pa.Array, char_classes: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    code_point_arrays = (
        np.frombuffer(text.encode("utf-32-le"), "<u4") for text in to_list(texts)
    )
    class_counts = np.array(
        [
            np.bincount(
                char_classes.take(code_points, mode="clip"), minlength=len(SCRIPTS) + 2
            )
            for code_points in code_point_arrays
        ]
    )
    script_counts = class_counts[:, 2:]
    return class_counts[:, 1], pa.array(SCRIPTS).take(
        pa.array(script_counts.argmax(axis=1), mask=~script_counts.any(axis=1))
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, offsets = split_lines(texts)
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    return list_sums(
        has_word
        & ~is_first_occurrence(
            parent_indices(offsets) << 32 | lines.dictionary_encode().indices.to_numpy()
        ),
        offsets,
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    trigrams_per_text = np.maximum(words.counts - 2, 0)
    starts = concat_ranges(words.offsets[:-1], trigrams_per_text)
    radix = len(words.distinct)
    first, second, third = (words.codes[starts + offset] for offset in range(3))
    bigram_ids = factorize(
        (
            np.repeat(np.arange(len(trigrams_per_text)), trigrams_per_text) * radix
            + first
        )
        * radix
        + second
    )
    trigram_ids = factorize(bigram_ids * radix + third)
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return list_sums(is_repeated, words.offsets)


def _compute_token_stats(
    vocabulary: Vocabulary, lists: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token count, fallback token count and token entropy of each text."""
    token_ids, offsets = from_lists(lists)
    sorted_keys = np.sort(parent_indices(offsets) << 32 | token_ids)
    token_counts = np.diff(offsets)
    key_offsets = run_offsets(sorted_keys)
    text_indices = sorted_keys[key_offsets[:-1]] >> 32
    probabilities = np.diff(key_offsets) / token_counts[text_indices]
    entropy = np.bincount(
        text_indices,
        -probabilities * np.log2(probabilities),
        minlength=len(token_counts),
    )
    return token_counts, list_sums(vocabulary.is_fallback[token_ids], offsets), entropy
