"""Seek table support for the Zstandard seekable format.

A file is a sequence of independent frames followed by a skippable frame that lists their sizes.
Any Zstandard tool can read it sequentially, and the seek table allows random access to each frame.
"""

import itertools
import struct
from collections.abc import Sequence

import pyarrow as pa

_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
# Footer layout: frame count, flags and magic number.
_FOOTER, _FOOTER_BYTES = "<IBI", 9


def build_seek_table(frame_sizes: Sequence[tuple[int, int]]) -> bytes:
    """Build the trailing seek table frame from (compressed, decompressed) frame sizes."""
    entries = b"".join(struct.pack("<II", *pair) for pair in frame_sizes)
    content = entries + struct.pack(_FOOTER, len(frame_sizes), 0, _SEEKABLE_MAGIC)
    return struct.pack("<II", _SKIPPABLE_MAGIC, len(content)) + content


def read_frame_offsets(file: pa.NativeFile) -> list[int]:
    """Return the start offset of each frame, followed by the end offset of the last frame."""
    footer_offset = max(file.size() - _FOOTER_BYTES, 0)
    footer = file.read_at(_FOOTER_BYTES, footer_offset).rjust(_FOOTER_BYTES)
    n_frames, flags, magic = struct.unpack(_FOOTER, footer)
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("The file does not end in a seek table")
    entry_struct = struct.Struct("<III" if flags & _CHECKSUM_FLAG else "<II")
    entries = file.read_at(
        n_frames * entry_struct.size, footer_offset - n_frames * entry_struct.size
    )
    return [
        0,
        *itertools.accumulate(sizes[0] for sizes in entry_struct.iter_unpack(entries)),
    ]
