"""Load public tokeniser vocabularies to encode words and identify byte fallback tokens for quality metrics."""

import base64
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

from ledgerloom.llm.support.words import to_list
from ledgerloom.llm.tokens.encoding import TOKEN_IDS_TYPE, BatchEncoder

# Standard byte-level BPE pre-tokenisation pattern, minus the rule for whitespace runs, which words never contain.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"


@dataclass(frozen=True)
class Vocabulary:
    """A tokeniser vocabulary.

    `encode` tokenises each word as if preceded by a space. `is_fallback` flags byte fallback and unknown token IDs.
    """

    encode: BatchEncoder
    is_fallback: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece `.model` file or a `.tiktoken` BPE ranks file."""
        if path.endswith(".model"):
            return cls._of_pieces(path)
        if path.endswith(".tiktoken"):
            return cls._of_ranks(path)
        raise ValueError(f"{path} is neither a .model nor a .tiktoken file")

    @classmethod
    def _of_pieces(cls, path: str) -> "Vocabulary":
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        is_fallback = [
            model.is_byte(token_id) or model.is_unknown(token_id)
            for token_id in range(len(model))
        ]
        return cls(
            lambda words: pa.array(
                model.encode(to_list(words), num_threads=1), TOKEN_IDS_TYPE
            ),
            np.array(is_fallback),
        )

    @classmethod
    def _of_ranks(cls, path: str) -> "Vocabulary":
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        model = tiktoken.Encoding(
            path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        is_fallback = np.zeros(max(ranks.values()) + 1, bool)
        is_fallback[
            [
                rank
                for token, rank in ranks.items()
                if token.decode(errors="ignore").encode() != token
            ]
        ] = True

        def encode(words: pa.Array) -> pa.ListArray:
            return pa.array(
                [model.encode_ordinary(" " + word) for word in to_list(words)],
                TOKEN_IDS_TYPE,
            )

        return cls(encode, is_fallback)
