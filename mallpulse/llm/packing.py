"""Texts and numbers packed for a shuffle, which then writes about half as much."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMBER_BITS = 1 << 26  # 8 MB


def packed(text: str = "text") -> Column:
    """A text column as compressed UTF-8; NULL counts as empty."""
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=3, write_checksum=False).compress
        return pa.array((compress((t.as_py() or "").encode()) for t in texts), pa.binary())
    return F.arrow_udf(pack, "binary").asNondeterministic()(F.col(text))


def packed_members(rows: DataFrame, members: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The packed texts of the rows whose key is among the members, and of a few others: key, text.

    The members go to the tasks as MEMBER_BITS bits at places given by their hashes, whatever their number. So a member
    is never missed, and rows that only share a place with one are left for the join that follows. It then shuffles the
    texts that it needs instead of all of them; with far more members than bits, it shuffles all.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MEMBER_BITS)) + 1
    bits = np.zeros(MEMBER_BITS // 8, np.uint8)
    parts = members.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    for row in parts.toLocalIterator():
        bits[(row.part - 1) * len(row.bits): row.part * len(row.bits)] = np.frombuffer(row.bits, np.uint8)

    def pack(places: pa.Array, texts: pa.Array) -> pa.Array:
        at = np.asarray(places) - 1
        compress = zstandard.ZstdCompressor(level=3, write_checksum=False).compress
        return pa.array((compress((t.as_py() or "").encode()) if kept else None for kept, t in zip(bits[at >> 3] >> (at & 7) & 1, texts)), pa.binary())
    wanted = F.arrow_udf(pack, "binary").asNondeterministic()(place, F.col(text))
    return rows.select(key, wanted.alias("text")).where("text is not null")


def unpacked(values: pa.Array) -> pa.Array:
    """The texts of packed values."""
    expand = zstandard.ZstdDecompressor().decompress
    return pa.array((expand(v.as_py()).decode() for v in values), pa.large_string())


def packed_numbers(values: np.ndarray) -> bytes:
    """Whole numbers from 0 to 2 ** 64 - 1, compressed."""
    data = values.astype(np.uint64).tobytes()
    planes = np.frombuffer(data, np.uint8).reshape(-1, 8).T.tobytes()  # sorted or small numbers share their high bytes
    compress = zstandard.ZstdCompressor(level=1, write_checksum=False).compress
    return min(b"\0" + compress(data), b"\1" + compress(planes), key=len)


def numbers(value: bytes) -> np.ndarray:
    """The numbers of a packed value."""
    data = zstandard.ZstdDecompressor().decompress(value[1:])
    return np.frombuffer(data, np.uint64) if value[0] == 0 else np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).reshape(-1)
