"""Byte-level BPE: encode whole texts to token ids and decode ids back to bytes.

The vocabulary is a rank file: one base64 token and its rank per line. The tokenizers
library does the merging, one Arrow batch at a time. It works on printable characters, so
every byte has a stand-in character; decoding reads each id's bytes from the rank table
and joins them, which also puts characters together that were split over several tokens.
"""

from __future__ import annotations

import base64
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from lasttouch.llm.columns import BatchFunction, add_columns, text_groups
from lasttouch.llm.pieces import PieceEncoder, shared_encoder, spread

# How the vocabularies split text before merging: contractions, words, numbers, other
# runs, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters that the pattern's \s matches.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space looks ahead to the run that follows it, and nothing looks further.
_PIECE = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")

# Texts encoded at once hold about this many characters; bounds the memory of one call.
GROUP_CHARS = 1 << 20
# Pieces that a worker remembers. Where texts are decoded in the same stage, every core has two
# workers that take turns at encoding, and both keep theirs.
MAX_PIECES = 300_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens: list[bytes] = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


@cache
def byte_characters() -> tuple[str, ...]:
    """The stand-in character of each byte: itself where that is printable, else the next
    free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return tuple(chr(b if b in printable else next(spare)) for b in range(256))


def build_tokenizer(tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer that merges the pair with the lowest resulting rank first.

    Every way to cut a token into two known tokens is a merge that yields it; merges are
    listed by the rank of their result.
    """
    stand_in = byte_characters()
    ranks = {token: rank for rank, token in enumerate(tokens)}
    text = ["".join(stand_in[b] for b in token) for token in tokens]
    merges = [
        (text[ranks[token[:cut]]], text[ranks[token[cut:]]])
        for token in tokens
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({t: i for i, t in enumerate(text)}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def encode(docs: DataFrame, rank_file: str, *, text: str = "text", offsets: bool = False) -> DataFrame:
    """``docs`` with ``ids``: the token ids of each whole text, packed as little-endian
    unsigned 32-bit integers (``numpy.frombuffer(ids, "<u4")``).

    With ``offsets``, also ``char_starts``: for each token the character of the text in
    which its first byte lies, packed alike. A null or empty text gives empty values.
    ``rank_file`` must be readable at the same path on the driver.
    """
    tokens = read_ranks(rank_file)
    position = docs.columns.index(text)

    def make() -> BatchFunction:
        encoder = shared_encoder(rank_file, lambda: PieceEncoder(build_tokenizer(tokens), _PIECE.findall, MAX_PIECES))
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))

        def run(batch: pa.RecordBatch) -> list[pa.Array]:
            packed, starts = [], []
            for group in text_groups(batch.column(position), GROUP_CHARS):
                ids, ends = encoder(group)
                a = 0
                for value, b in zip(group, ends.tolist()):
                    packed.append(ids[a:b].astype("<u4").tobytes())
                    if offsets:
                        starts.append(char_starts(value, sizes[ids[a:b]]))
                    a = b
            return [pa.array(x, pa.binary()) for x in ([packed, starts] if offsets else [packed])]

        return run

    return add_columns(docs, "ids binary" + ", char_starts binary" * offsets, make)


def char_starts(text: str, token_bytes: np.ndarray) -> bytes:
    """For tokens of the given byte lengths that make up ``text``: the index of the
    character that holds each one's first byte."""
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return character[np.cumsum(token_bytes) - token_bytes].astype("<u4").tobytes()


def decode(docs: DataFrame, rank_file: str, *, ids: str = "ids") -> DataFrame:
    """``docs`` with ``decoded``: the bytes that the packed ``ids`` stand for (null: none).
    Whole texts decode to valid UTF-8; a slice of ids may begin or end inside a
    character, which is why the result is binary."""
    tokens = read_ranks(rank_file)
    position = docs.columns.index(ids)

    def make() -> BatchFunction:
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        table, starts = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes

        def run(batch: pa.RecordBatch) -> list[pa.Array]:
            def text(packed: bytes | None) -> bytes:
                values = np.frombuffer(packed or b"", "<u4")
                return table[spread(starts[values], sizes[values])].tobytes()

            return [pa.array([text(x.as_py()) for x in batch.column(position)], pa.binary())]

        return run

    return add_columns(docs, "decoded binary", make)
