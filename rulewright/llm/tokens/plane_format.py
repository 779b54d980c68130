"""A random-access file format that stores token ids in compressed bit or byte planes.

The ids of all documents are concatenated into one stream and split into fixed-size blocks. Each block is
transposed so that plane p holds bit (or byte) p of each id. High-order planes have much lower entropy than
low-order ones, so they compress better separately. All numbers are little-endian.

    magic
    chunks          one checksummed zstandard frame per block and plane
    chunk index     int64 file offset of every chunk, plus the end offset of the last chunk
    document index  per document: int64 id, validity byte (0 for a null id), int64 end offset in the stream
    footer          ids per block, bits per plane, plane count, token count, document count, chunk index offset, magic
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from rulewright.llm.tokens.ids import ID, Tokens

_MAGIC = b"RWPLANE1"
_FOOTER = struct.Struct("<IBBQQQ8s")
_OFFSET = np.dtype("<i8")
_DOCUMENT = np.dtype([("id", "<i8"), ("has_id", "?"), ("end", "<i8")])


@dataclass(frozen=True)
class PlaneLayout:
    """Blocks of `block_ids` ids, split into planes of `plane_bits` (1 or 8) and compressed at `level`."""

    block_ids: int = 65_536
    plane_bits: int = 8
    level: int = 1

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError("planes hold 1 or 8 bits, and a block at least one id")

    def split(self, ids: np.ndarray, n_planes: int) -> list[bytes]:
        shifted = (
            (ids >> (plane_idx * self.plane_bits)).astype(np.uint8)
            for plane_idx in range(n_planes)
        )
        return [
            (np.packbits(plane & 1) if self.plane_bits == 1 else plane).tobytes()
            for plane in shifted
        ]

    def join(self, planes: list[bytes], count: int) -> np.ndarray:
        ids = np.zeros(count, ID)
        for plane_idx, plane_bytes in enumerate(planes):
            plane = np.frombuffer(plane_bytes, np.uint8)
            if self.plane_bits == 1:
                plane = np.unpackbits(plane, count=count)
            ids |= plane.astype(ID) << (plane_idx * self.plane_bits)
        return ids


class PlaneWriter:
    """Appends documents to an open file, buffering only the indexes and a partial block between calls."""

    def __init__(self, file: BinaryIO, layout: PlaneLayout, max_token_id: int):
        self._file = file
        self._layout = layout
        self._largest_id = max_token_id
        self._planes = -(-max(max_token_id.bit_length(), 1) // layout.plane_bits)
        self._compressor = zstandard.ZstdCompressor(layout.level, write_checksum=True)
        self._pending = np.zeros(0, ID)
        self._chunk_offsets = [file.write(_MAGIC)]
        self._document_index = bytearray()
        self.n_tokens = self.n_documents = 0

    def append(self, doc_ids: pa.Array, tokens: Tokens) -> None:
        if tokens.ids.max(initial=0) > self._largest_id:
            raise ValueError(f"an id exceeds {self._largest_id}")
        entries = np.zeros(len(doc_ids), _DOCUMENT)
        entries["id"], entries["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
        entries["end"] = self.n_tokens + tokens.offsets[1:]
        self._document_index += entries.tobytes()
        self.n_tokens += len(tokens.ids)
        self.n_documents += len(doc_ids)
        self._pending = np.concatenate([self._pending, tokens.ids])
        while len(self._pending) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()
        self._file.write(
            np.array(self._chunk_offsets, _OFFSET).tobytes() + self._document_index
        )
        layout_fields = self._layout.block_ids, self._layout.plane_bits, self._planes
        self._file.write(
            _FOOTER.pack(
                *layout_fields,
                self.n_tokens,
                self.n_documents,
                self._chunk_offsets[-1],
                _MAGIC,
            )
        )

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        for plane in self._layout.split(block, self._planes):
            self._chunk_offsets.append(
                self._chunk_offsets[-1]
                + self._file.write(self._compressor.compress(plane))
            )


class PlaneReader:
    """A random-access reader for an open plane file. Does not require Spark.

    Document i has the id `doc_ids[i]` and the tokens `read(offsets[i], offsets[i + 1])`.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        footer = self._bytes(max(file.seek(0, 2) - _FOOTER.size, 0), _FOOTER.size)
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("not a whole file of token planes")
        (
            block_size,
            plane_bits,
            self._planes,
            self.n_tokens,
            n_documents,
            index_offset,
            _,
        ) = _FOOTER.unpack(footer)
        self._layout = PlaneLayout(block_size, plane_bits)
        n_chunks = -(-self.n_tokens // block_size) * self._planes
        self._chunk_offsets = np.frombuffer(
            self._bytes(index_offset, (n_chunks + 1) * _OFFSET.itemsize), _OFFSET
        )
        documents = np.frombuffer(
            file.read(n_documents * _DOCUMENT.itemsize), _DOCUMENT
        )
        self.doc_ids = pa.array(documents["id"].copy(), mask=~documents["has_id"])
        self.offsets = np.append(0, documents["end"])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `end`), reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(f"the file holds {self.n_tokens} tokens")
        block_size = self._layout.block_ids
        blocks = [
            self._block(block_idx)
            for block_idx in range(start // block_size, -(-end // block_size))
        ]
        return np.concatenate([np.zeros(0, ID), *blocks])[start % block_size :][
            : end - start
        ]

    def _block(self, block_idx: int) -> np.ndarray:
        offsets = self._chunk_offsets[block_idx * self._planes :][: self._planes + 1]
        compressed = np.frombuffer(
            self._bytes(offsets[0], offsets[-1] - offsets[0]), np.uint8
        )
        planes = [
            zstandard.decompress(chunk)
            for chunk in np.split(compressed, offsets[1:-1] - offsets[0])
        ]
        block_size = self._layout.block_ids
        return self._layout.join(
            planes, min(block_size, self.n_tokens - block_idx * block_size)
        )

    def _bytes(self, offset: int, count: int) -> bytes:
        self._file.seek(int(offset))
        return self._file.read(int(count))
