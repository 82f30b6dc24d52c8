"""Cached tokenization of text columns, producing the same ids as `tokenizers` at far lower cost."""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickwright.llm.arrays import flatten_bytes, sliding_byte_view
from tickwright.llm.segment_cache import SegmentCache

# Tokenizer pipeline steps that are known to process each word independently.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_SPLIT_WITHOUT_SPACE = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDS_PER_CALL = 256


class BatchTokenizer:
    """Encodes text columns without special tokens, truncation or padding.

    If the tokenizer is known to process words independently, each distinct word is encoded
    once and cached. Otherwise, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(tokenizer_json)
        self._separable = _separable_byte_pairs(config)
        suffix = self._separable.any() and config["model"].get("end_of_word_suffix")
        vocab = config["model"]["vocab"].items() if suffix else ()
        self._word_ends = {
            token_id for token, token_id in vocab if token.endswith(suffix)
        }
        self._cache = SegmentCache(self._encode_segments)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets for `texts`, which must not contain nulls."""
        data, offsets = flatten_bytes(texts)
        return self._cache.encode(
            data, offsets, self._separable[sliding_byte_view(data, "<u2")]
        )

    def _encode_segments(self, segments: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(segments), _WORDS_PER_CALL):
            batch = segments[start : start + _WORDS_PER_CALL]
            encoded = self._encode_words(
                [text for text in batch if text.lstrip(" \n").isalpha()]
            )
            yield from (encoded.get(text) or self._ids(text) for text in batch)

    def _encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Encode alphabetic words in one call; return {} unless end-of-word tokens delimit them."""
        if not self._word_ends:
            return {}
        ids = self._ids(" ".join(words))
        ends = [
            position
            for position, token_id in enumerate(ids, 1)
            if token_id in self._word_ends
        ]
        if len(ends) != len(words):
            return {}
        return {
            word: ids[start:end]
            for word, (start, end) in zip(words, pairwise([0, *ends]))
        }

    def _ids(self, text: str) -> list[int]:
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _separable_byte_pairs(config: dict) -> np.ndarray:
    """Return a mask of the little-endian byte pairs that can be split without changing the ids."""
    separable = np.zeros((256, 256), bool)
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and first_step == _SPLIT_WITHOUT_SPACE
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(t["normalized"] or t["single_word"] for t in config["added_tokens"])
    ):
        separable[list(string.whitespace.encode())] = True
        punctuation = string.punctuation.encode()
        letters = string.ascii_letters.encode()
        separable[np.ix_(list(punctuation), list(letters))] = True
        for token in config["added_tokens"]:
            for prev_byte, next_byte in pairwise(token["content"].encode()):
                separable[next_byte, prev_byte] = False
    return separable.ravel()
