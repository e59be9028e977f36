"""Comparing texts by how well zstandard compresses them with different dictionaries.

A dictionary of raw content lets the compressor copy from typical text of one class. The
fewer bytes a text takes with a class's dictionary, the closer it is to that class.
"""

from __future__ import annotations

import zstandard

# No field of the frame that would not differ between dictionaries.
_BARE = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}


def compressor(content: bytes, **parameters: int) -> zstandard.ZstdCompressor:
    """A compressor that can copy from ``content``."""
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) >= 8 else None
    settings = zstandard.ZstdCompressionParameters(**_BARE, **parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)
