"""Read and write the Zstandard seekable format.

A file consists of independent frames followed by a seek table of their sizes and checksums. The
seek table is a skippable frame, so any zstd tool can still decompress the whole file.
"""

from collections.abc import Iterator
from struct import calcsize, pack, unpack
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from halfstar.llm.batches import run_offsets

# Magic numbers and struct layouts defined by the format specification.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class CorruptFileError(ValueError):
    """Raised when a file is truncated or inconsistent with its seek table."""


class SeekableWriter:
    """Writes frames to `file`. Call `finish` to finalize the file."""

    def __init__(self, file: BinaryIO, level: int):
        self._file, self._entries = file, bytearray()
        self._compressor = zstandard.ZstdCompressor(level)

    def write(self, content: bytes) -> None:
        """Append a frame that can be decompressed independently."""
        self._add(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Append `metadata` as a checksummed skippable frame, then write the seek table."""
        self._add(_note_frame(metadata), b"")
        n_frames = len(self._entries) // calcsize(_ENTRY)
        footer = pack(_FOOTER, n_frames, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._file.write(_skippable(_TABLE_MAGIC, bytes(self._entries) + footer))

    def _add(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries += pack(_ENTRY, len(frame), len(content), _checksum(content))


class SeekableReader:
    """Provides random access to a file's frames. `sizes` holds their decompressed sizes."""

    def __init__(self, file: BinaryIO, n_bytes: int):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = n_bytes - calcsize(_FOOTER)
        n_frames, flags, magic = unpack(_FOOTER, self._read(table_end, n_bytes))
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFileError(
                "The file doesn't end in a seek table with checksums"
            )
        header_size = calcsize(_SKIPPABLE_HEADER)
        table_start = table_end - n_frames * calcsize(_ENTRY) - header_size
        table = self._read(table_start, n_bytes)
        entries = np.frombuffer(table, "<u4", 3 * n_frames, header_size).reshape(-1, 3)
        self._offsets = run_offsets(entries[:, 0])
        self._checksums = entries[:, 2]
        self.sizes = entries[:-1, 1].astype(np.int64)
        if (
            table != _skippable(_TABLE_MAGIC, table[header_size:])
            or self._offsets[-1] != table_start
        ):
            raise CorruptFileError(
                "The frames and the seek table don't add up to the file"
            )
        if entries[-1:, 1:].tolist() != [[0, _checksum(b"")]]:
            raise CorruptFileError("The last frame is not a note")

    def note(self) -> bytes:
        """Return the metadata passed to `SeekableWriter.finish`."""
        frame = self._read(self._offsets[-2], self._offsets[-1])
        metadata = frame[len(_note_frame(b"")) :]
        if frame != _note_frame(metadata):
            raise CorruptFileError("The note fails its checksum")
        return metadata

    def frames(self, first: int, stop: int) -> Iterator[bytes]:
        """Fetch frames [`first`, `stop`) in one read, then decompress, validate and yield each."""
        offsets = (self._offsets[first : stop + 1] - self._offsets[first]).tolist()
        data = memoryview(self._read(self._offsets[first], self._offsets[stop]))
        for frame_idx, start, end in zip(range(first, stop), offsets, offsets[1:]):
            try:
                size_matches = (
                    zstandard.frame_content_size(data[start:end])
                    == self.sizes[frame_idx]
                )
                content = (
                    self._decompressor.decompress(data[start:end])
                    if size_matches
                    else None
                )
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"Frame {frame_idx} can't be decompressed"
                ) from error
            if content is None or _checksum(content) != self._checksums[frame_idx]:
                raise CorruptFileError(
                    f"Frame {frame_idx} doesn't match its size or checksum"
                )
            yield content

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("The file is cut off")
        self._file.seek(int(start))
        return self._file.read(int(end - start))


def _note_frame(metadata: bytes) -> bytes:
    return _skippable(_NOTE_MAGIC, pack("<I", _checksum(metadata)) + metadata)


def _skippable(magic: int, payload: bytes) -> bytes:
    return pack(_SKIPPABLE_HEADER, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
