"""A file format that stores token ids as compressed bit or byte planes.

Token ids are split into fixed-size chunks. Each chunk is transposed into planes that hold the same
bit or byte of every id, and each plane is one zstandard frame. All numbers are little-endian::

    frames            in chunk order, least significant plane first
    chunk index       int64 file offset of each frame, then the end offset of the last frame
    document index    int64 id of each document, then the int64 offset of each document's first
                      token, then the total token count
    footer            chunk count, document count, ids per chunk, bytes per id, bits per plane,
                      ``TWPLANE1``
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import zstandard

from tillwatch.llm.batches import lengths_to_offsets

_MAGIC = b"TWPLANE1"
_FOOTER_FORMAT = "<qqqBB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_INDEX_DTYPE = np.dtype("<i8")


@dataclass(frozen=True)
class PlaneLayout:
    """The number of token ids per chunk and the plane width (1 or 8 bits per id)."""

    chunk_ids: int = 1 << 16
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.chunk_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                f"chunks need at least one id and planes 1 or 8 bits: {self}"
            )

    def split(self, token_ids: np.ndarray) -> np.ndarray:
        """Transpose a chunk of token ids into planes, with one row of bytes per plane."""
        planes = token_ids.view(np.uint8).reshape(-1, token_ids.itemsize).T
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return np.ascontiguousarray(planes)

    def join(self, planes: np.ndarray, id_type: np.dtype) -> np.ndarray:
        """Reassemble a chunk's token ids; bit planes zero-pad the result to a multiple of eight."""
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1), axis=0, bitorder="little"
            )
        return np.stack(list(planes), axis=1).view(id_type).ravel()


class PlaneWriter:
    """Writes documents to an open file. Documents must be added in ascending id order."""

    def __init__(self, file: BinaryIO, id_type: np.dtype, layout: PlaneLayout) -> None:
        self._file, self._layout = file, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, id_type)
        self._frame_sizes: list[int] = []
        self._doc_ids = [np.empty(0, np.int64)]
        self._lengths = [np.empty(0, np.int64)]
        self.chunks = self.documents = self.tokens = 0

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> None:
        """Append documents whose ``token_ids`` are delimited by consecutive ``doc_offsets``."""
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(np.diff(doc_offsets))
        self.documents += len(doc_ids)
        self.tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Write the last chunk, the indexes and the footer."""
        if len(self._pending):
            self._write_chunk()
        doc_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        indexes = np.concatenate(
            [lengths_to_offsets(self._frame_sizes), *self._doc_ids, doc_offsets]
        )
        self._file.write(indexes.astype(_INDEX_DTYPE).tobytes())
        layout_fields = (
            self._layout.chunk_ids,
            self._pending.itemsize,
            self._layout.plane_bits,
        )
        self._file.write(
            struct.pack(
                _FOOTER_FORMAT, self.chunks, self.documents, *layout_fields, _MAGIC
            )
        )

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        for plane in self._layout.split(chunk):
            frame = self._compressor.compress(plane)
            self._file.write(frame)
            self._frame_sizes.append(len(frame))
        self.chunks += 1


class PlaneReader:
    """Random-access reader for an open file; ``bounds`` holds the token offsets of ``doc_ids``."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        index_end = max(0, file.seek(0, 2) - _FOOTER_BYTES)
        footer = self._bytes_at(index_end, _FOOTER_BYTES)
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("this is not a complete token file")
        num_chunks, num_docs, chunk_size, id_bytes, plane_bits, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self.layout = PlaneLayout(chunk_size, plane_bits)
        self.id_type = np.dtype(f"<u{id_bytes}")
        self._planes = 8 * id_bytes // plane_bits

        section_ends = np.cumsum(
            [num_chunks * self._planes + 1, num_docs, num_docs + 1]
        )
        index_bytes = int(section_ends[-1]) * _INDEX_DTYPE.itemsize
        indexes = np.frombuffer(
            self._bytes_at(index_end - index_bytes, index_bytes), _INDEX_DTYPE
        )
        self._frames, self.doc_ids, self.bounds = np.split(indexes, section_ends[:-1])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, fetching only the chunks that contain them."""
        chunk_size = self.layout.chunk_ids
        chunks = [
            self._chunk(i) for i in range(start // chunk_size, -(-stop // chunk_size))
        ]
        return np.concatenate([np.empty(0, self.id_type), *chunks])[
            start % chunk_size :
        ][: stop - start]

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with the given ``doc_id``."""
        doc_idx = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[doc_idx : doc_idx + 1]:
            raise KeyError(doc_id)
        return self.read(*self.bounds[doc_idx : doc_idx + 2])

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        frame_offsets = self._frames[chunk_idx * self._planes :][: self._planes + 1]
        data = self._bytes_at(
            int(frame_offsets[0]), int(frame_offsets[-1] - frame_offsets[0])
        )
        planes = [
            np.frombuffer(self._decompressor.decompress(data[start:stop]), np.uint8)
            for start, stop in pairwise(frame_offsets - frame_offsets[0])
        ]
        return self.layout.join(np.stack(planes), self.id_type)[: self.layout.chunk_ids]

    def _bytes_at(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)
