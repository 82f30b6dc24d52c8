"""Token files in the Zstandard seekable format, one independent frame per document.

    frame of document 1 | ... | frame of document n | skippable frame | seek table

The skippable frame stores the token id width and the document ids. The seek table lists each
frame's compressed size, uncompressed size and checksum (the low 32 bits of its XXH64). Any zstd
tool can decompress the file to raw little-endian token ids; a reader that uses the seek table can
decompress only the frames it needs.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tickwright.llm.arrays import lengths_to_offsets

# Magic numbers and layouts of the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_FRAME_HEADER = "<II"
_FOOTER = "<IBI"
_ENTRY = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


class CorruptFileError(ValueError):
    """Raised when a token file is malformed or fails an integrity check."""


def write_frames(
    file: pa.NativeFile, documents: Iterable[tuple[int, np.ndarray]], id_bytes: int
) -> tuple[list[int], int]:
    """Write one frame per (doc_id, token ids) pair; return the doc ids and total token count."""
    compressor = zstandard.ZstdCompressor(level=1)
    doc_ids, entries = [], []
    for doc_id, token_ids in documents:
        if int(token_ids.max(initial=0)) >= 256**id_bytes:
            raise ValueError(
                f"document {doc_id} has an id that needs over {id_bytes} bytes"
            )
        payload = token_ids.astype(f"<u{id_bytes}").tobytes()
        doc_ids.append(doc_id)
        entries.append(
            (file.write(compressor.compress(payload)), len(payload), _checksum(payload))
        )
    metadata = np.array([id_bytes, *doc_ids], "<i8").tobytes()
    metadata += struct.pack("<I", _checksum(metadata))
    entries.append(
        (
            file.write(_pack_skippable_frame(_SKIPPABLE_MAGIC, metadata)),
            0,
            _checksum(b""),
        )
    )
    seek_table = np.array(entries, _ENTRY)
    footer = struct.pack(_FOOTER, len(seek_table), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
    file.write(_pack_skippable_frame(_SEEK_TABLE_MAGIC, seek_table.tobytes() + footer))
    return doc_ids, int(seek_table["plain"].sum()) // id_bytes


class FrameReader:
    """Random-access token file reader. `doc_ids` and `starts` (token offsets) are per frame."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._table = _read_seek_table(file)
        self._positions = lengths_to_offsets(self._table["compressed"])
        self._decompressor = zstandard.ZstdDecompressor()
        metadata = self._frame(len(self._table) - 1)[struct.calcsize(_FRAME_HEADER) :]
        if metadata[-4:] != struct.pack("<I", _checksum(metadata[:-4])):
            raise CorruptFileError("the list of documents fails its checksum")
        values = np.frombuffer(metadata[:-4], "<i8")
        self._id_bytes = int(values[0])
        self.doc_ids = values[1:]
        self.starts = (
            lengths_to_offsets(self._table["plain"])[: len(self.doc_ids)]
            // self._id_bytes
        )

    def read(self, frame_index: int) -> np.ndarray:
        """Read one frame's token ids, validating size and checksum against the seek table."""
        _, size, checksum = self._table[frame_index].item()
        try:
            payload = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"document {self.doc_ids[frame_index]} is unreadable"
            ) from error
        if (len(payload), _checksum(payload)) != (size, checksum):
            raise CorruptFileError(
                f"document {self.doc_ids[frame_index]} fails its checksum"
            )
        return np.frombuffer(payload, f"<u{self._id_bytes}")

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._positions[frame_index : frame_index + 2].tolist()
        return self._file.read_at(end - start, start)


def _read_seek_table(file: pa.NativeFile) -> np.ndarray:
    footer_bytes = struct.calcsize(_FOOTER)
    end = file.size() - footer_bytes
    if end > 0:
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(footer_bytes, end)
        )
        size = num_frames * _ENTRY.itemsize
        if (flags, magic) == (_HAS_CHECKSUMS, _SEEKABLE_MAGIC) and 0 < size <= end:
            return np.frombuffer(file.read_at(size, end - size), _ENTRY)
    raise CorruptFileError("the file does not end in a seek table")


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER, magic, len(content)) + content


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
