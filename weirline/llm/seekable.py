"""Read and write the seekable Zstandard format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard tool can still read the file sequentially.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from weirline.llm.arrays import lengths_to_offsets

# Magic numbers of the seek table's skippable frame and footer, and the checksum flag.
TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
_FRAME_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Buffers records into frames of at least ``frame_bytes``. A record is never split across frames."""

    def __init__(self, output: pa.NativeFile, frame_bytes: int, level: int):
        self._output = output
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record, and return its frame index and its offset in the uncompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), HAS_CHECKSUMS, FOOTER_MAGIC
        )
        self._output.write(
            _FRAME_HEADER.pack(TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._output.write(frame)
        self._entries.append(
            _ENTRY.pack(len(frame), len(self._pending), _checksum(self._pending))
        )
        self._pending = bytearray()


class SeekableReader:
    """Provides random access to a file's frames through its seek table."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        if magic != FOOTER_MAGIC:
            raise ValueError("The file does not end with a seek table")
        num_fields = 3 if flags & HAS_CHECKSUMS else 2
        table_bytes = 4 * num_fields * num_frames
        self._entries = np.frombuffer(
            file.read_at(table_bytes, footer_offset - table_bytes), "<u4"
        ).reshape(num_frames, num_fields)
        self._offsets = lengths_to_offsets(self._entries[:, 0])
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Return one decompressed frame, validated against the seek table."""
        compressed_bytes, content_bytes, *checksum = self._entries[index].tolist()
        content = self._decompressor.decompress(
            self._file.read_at(compressed_bytes, self._offsets[index]), content_bytes
        )
        if len(content) != content_bytes or checksum not in ([], [_checksum(content)]):
            raise ValueError(f"Frame {index} does not match the seek table")
        return content
