"""SentencePiece encoding and decoding for BPE models, using a backtracking encoder.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair is the BPE
encoding of its own characters. That sequence is unique, so it can be found left to right: try the
longest Aho-Corasick match at each position, then progressively shorter pieces, and backtrack if
none is compatible with the previous piece. A bitset of failed positions keeps the search linear in
the length of the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickwright.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    to_list_column,
    lengths_to_offsets,
    release_memory,
    run_offsets,
    sliding_byte_view,
)
from tickwright.llm.corpus import select_texts
from tickwright.llm.segment_cache import SegmentCache

# SentencePiece's whitespace marker. This module stores pieces with plain spaces instead.
SPACE_MARK = "▁"
_SLICE_ITEMS = 2**19
_CACHED_PAIRS = 2**17
# Maps Python's surrogate escapes for invalid UTF-8 bytes to the replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a SentencePiece BPE model."""

    # Token id and merge priority of each normal piece.
    ids: dict[str, int]
    scores: dict[str, float]
    # Byte-fallback token ids for out-of-vocabulary characters, indexed by byte value.
    byte_ids: list[int]
    # Decoded bytes of each piece, indexed by token id.
    surfaces: list[bytes]
    unknown_id: int
    # Dummy prefix prepended to every non-empty text: a space or an empty string.
    prefix: str

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model file. It must be a BPE model with byte fallback and no normalisation."""
        processor = SentencePieceProcessor(model_file=path)
        ids, scores, byte_ids, surfaces = {}, {}, [], []
        for token_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes([len(byte_ids)]))
                byte_ids.append(token_id)
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece], scores[piece] = token_id, processor.get_score(token_id)
        prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""
        model = cls(ids, scores, byte_ids, surfaces, processor.unk_id(), prefix)
        sample_text = "  ﬁ\t" + "".join(list(ids)[::97])
        if len(byte_ids) != 256 or BacktrackingEncoder(model).ids(
            prefix + sample_text
        ) != processor.encode(sample_text):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )
        return model


class BacktrackingEncoder:
    """BPE encoder that tokenises text by backtracking search instead of iterative merging."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in model.ids:
            if len(piece) > 1:
                self._automaton.add_word(piece)
        self._automaton.make_automaton()
        self._compatible = lru_cache(_CACHED_PAIRS)(
            partial(_is_valid_token_pair, model.scores)
        )

    def ids(self, text: str) -> list[int]:
        """Encode `text` as token ids, using byte fallback for out-of-vocabulary characters."""
        vocab = self._model.ids
        byte_ids = self._model.byte_ids
        ids = []
        for piece in self.split(text):
            if piece in vocab:
                ids.append(vocab[piece])
            else:
                ids.extend(byte_ids[byte] for byte in piece.encode())
        return ids

    def split(self, text: str) -> list[str]:
        """Split `text` into pieces; each out-of-vocabulary character becomes its own piece."""
        max_lengths = [1] * len(text)
        for last_idx, length in self._automaton.iter(text):
            max_lengths[last_idx - length + 1] = length
        failed_positions = bytearray(len(text) // 8 + 1)
        vocab = self._model.ids
        is_compatible = self._compatible
        pieces, position = [""], 0
        while position < len(text):
            for end in range(position + max_lengths[position], position, -1):
                piece = text[position:end]
                if (
                    (piece in vocab or len(piece) == 1)
                    and not failed_positions[end >> 3] >> (end & 7) & 1
                    and is_compatible(pieces[-1], piece)
                ):
                    pieces.append(piece)
                    position = end
                    break
            else:
                failed_positions[position >> 3] |= 1 << (position & 7)
                position -= len(pieces.pop())
        return pieces[1:]


def _is_valid_token_pair(scores: dict[str, float], left: str, right: str) -> bool:
    """Check whether BPE-encoding `left + right` reproduces both pieces; `left` may be empty."""
    get_score = scores.get
    symbols = list(left + right)
    merge_scores = [
        get_score(first + second, -math.inf) for first, second in pairwise(symbols)
    ]
    while merge_scores and (best_score := max(merge_scores)) > -math.inf:
        idx = merge_scores.index(best_score)
        symbols[idx] += symbols.pop(idx + 1)
        del merge_scores[idx]
        if idx > 0:
            merge_scores[idx - 1] = get_score(
                symbols[idx - 1] + symbols[idx], -math.inf
            )
        if idx < len(merge_scores):
            merge_scores[idx] = get_score(symbols[idx] + symbols[idx + 1], -math.inf)
    return symbols == ([left, right] if left else [right])


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenise `docs`, returning `doc_id`, `token_ids` and the `decoded` text for each.

    See `corpus` for how irregular rows are handled.
    """
    encoded = select_texts(docs).select(
        "doc_id", round_trip(F.col("text"), model).alias("both")
    )
    return encoded.select("doc_id", "both.*")


def encode(text: Column, model: PieceModel) -> Column:
    """Encode `text` as token ids, without BOS or EOS. Null or empty text gives an empty array."""

    @F.arrow_udf("array<int>")
    def encode_pieces(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_columns(model, columns)

    return encode_pieces(_normalise_text(text, model))


def round_trip(text: Column, model: PieceModel) -> Column:
    """Encode and decode `text` in one pass, returning a struct of `token_ids` and `decoded`."""

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def encode_and_decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for ids in _encode_columns(model, columns):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["token_ids", "decoded"]
            )

    return encode_and_decode(_normalise_text(text, model))


def decode(token_ids: Column, model: PieceModel) -> Column:
    """Decode `token_ids` to text, treating a null array as empty.

    Null and out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8 byte is
    replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_pieces(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for column in columns:
            yield from map(
                decoder.decode, _iter_slices(column, column.offsets.to_numpy())
            )

    return decode_pieces(token_ids)


def _normalise_text(text: Column, model: PieceModel) -> Column:
    normalised = F.concat(
        F.lit(model.prefix), F.replace(text, F.lit(SPACE_MARK), F.lit(" "))
    )
    return F.when(text != "", normalised).otherwise("")


def _encode_columns(
    model: PieceModel, columns: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    encoder = BacktrackingEncoder(model)
    is_separable = _separable_byte_pairs(model)
    cache = SegmentCache(lambda segments: map(encoder.ids, segments))
    for column in columns:
        for chunk in _iter_slices(column, flatten_bytes(column)[1]):
            data, offsets = flatten_bytes(chunk)
            yield to_list_column(
                *cache.encode(
                    data, offsets, is_separable[sliding_byte_view(data, "<u2")]
                )
            )
    release_memory()


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        unprefixed_surfaces = list(model.surfaces)
        for piece, token_id in model.ids.items():
            unprefixed_surfaces[token_id] = piece.removeprefix(model.prefix).encode()
        self._size = len(unprefixed_surfaces)
        self._unknown_id = model.unknown_id
        # The second half holds each piece without the dummy prefix, for use at the start of a text.
        self._surfaces = pa.array(
            model.surfaces + unprefixed_surfaces, pa.large_binary()
        )
        self._is_visible = np.array([bool(surface) for surface in model.surfaces])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id).astype(
            np.int32
        )
        is_visible = self._is_visible[ids]
        visible_idx = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible_idx = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
        ids[first_visible_idx[first_visible_idx < offsets[1:]]] += self._size
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        # Split at control tokens so the bytes on either side never decode as one character.
        split_points = np.union1d(offsets, np.flatnonzero(~is_visible))
        data, byte_offsets = flatten_bytes(
            _decode_utf8(to_binary_column(data, byte_offsets[split_points]))
        )
        return to_binary_column(
            data, byte_offsets[np.searchsorted(split_points, offsets)]
        ).view(pa.string())


def _decode_utf8(byte_strings: pa.Array) -> pa.Array:
    try:
        return byte_strings.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            raw.decode(errors="surrogateescape") for raw in byte_strings.to_pylist()
        )
        return pa.array(
            [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped]
        )


def _separable_byte_pairs(model: PieceModel) -> np.ndarray:
    """Return a mask of the little-endian byte pairs never found inside a character or piece."""
    second_byte = np.arange(2**16) >> 8
    is_separable = second_byte & 0xC0 != 0x80
    data, offsets = flatten_bytes(pa.array(list(model.ids)))
    is_separable[np.delete(sliding_byte_view(data, "<u2"), offsets[1:-1] - 1)] = False
    return is_separable


def _iter_slices(column: pa.Array, offsets: np.ndarray) -> Iterator[pa.Array]:
    for start, end in pairwise(run_offsets(offsets[:-1] // _SLICE_ITEMS)):
        yield column[start:end]
