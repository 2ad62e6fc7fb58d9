"""Byte-pair encoding and decoding of whole texts, whose splits are found with arrays instead of a pattern.

Before pairs are merged, a text is cut into words with their leading space, contractions, numbers, signs and white
space. Every character has a class, and each class is a function from the state before it to the state after it.
Joining two such functions gives another one, and there are few of them, so a scan over their numbers finds the state
at every byte at once, and with it every cut. The merges of a slice are kept for its next occurrence.

The ids equal those of the tiktoken library for the same rank file and its usual split pattern
`'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`, without special tokens.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.token_counts import default_ranks
from mallpulse.llm.words import BLOCK, gather, row_slices, text_bytes

CACHED_SLICES = 1 << 19  # slices whose merges a worker keeps
CACHED_BYTES = 64  # longer slices are merged each time
AHEAD = 8  # bytes after a block that can decide about its last character

# What a byte does: nothing (inside a character), or what its character is. White space is LAST before anything else.
INSIDE, LETTER, NUMBER, SIGN, WHITE, LAST_SPACE, LAST_WHITE, SHORT, LONG = range(9)
FIRST = 9  # added for the first character of a text
# What may go on at the next byte.
NOTHING, LETTERS, NUMBERS, SIGNS, WHITES, AFTER_SPACE, ONE_LEFT, TWO_LEFT = range(8)
_NEXT = {LETTER: LETTERS, NUMBER: NUMBERS, SIGN: SIGNS, WHITE: WHITES, LAST_SPACE: AFTER_SPACE, LAST_WHITE: NOTHING,
         SHORT: ONE_LEFT, LONG: TWO_LEFT}


def _step(symbol: int, state: int) -> tuple[int, bool]:
    """The state after a character, and whether a slice starts at it."""
    if symbol >= FIRST:
        return _step(symbol - FIRST, NOTHING)
    if symbol == INSIDE:
        return state, False
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):  # letters of a contraction such as 've
        return (NOTHING if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (SHORT, LONG) and state in (SIGNS, AFTER_SPACE):  # an apostrophe among other signs
        symbol = SIGN
    goes_on = state == _NEXT[symbol] and symbol in (LETTER, NUMBER, SIGN, WHITE)
    return _NEXT[symbol], not (goes_on or state == AFTER_SPACE and symbol in (LETTER, NUMBER, SIGN))


_STARTS = np.array([[_step(symbol, state)[1] for state in range(8)] for symbol in range(2 * FIRST)])


def _functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that symbols and their sequences stand for, and the number of each two joined."""
    known = [tuple(_step(symbol, state)[0] for state in range(8)) for symbol in range(2 * FIRST)]
    number = {f: k for k, f in reversed(list(enumerate(known)))}
    for f in known:  # grows while it is read
        for g in known[: 2 * FIRST]:
            both = tuple(g[state] for state in f)
            if both not in number:
                number[both] = len(known)
                known.append(both)
    joined = [[number[tuple(g[state] for state in f)] for g in known] for f in known]
    return np.array(known, np.uint8), np.array(joined, np.uint16)


_AFTER, _JOINED = _functions()


def running(steps: np.ndarray) -> np.ndarray:
    """Number of the function that all steps up to each one make together."""
    if len(steps) < 2:
        return steps
    out = np.empty_like(steps)
    pairs = running(_JOINED[steps[:-1:2], steps[1::2]])
    out[0], out[1::2] = steps[0], pairs
    out[2::2] = _JOINED[pairs[: len(out[2::2])], steps[2::2]]
    return out


@lru_cache(1)
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, WHITE or SIGN for every code point, by the Unicode tables of the tokenizer library."""
    import tiktoken

    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, SIGN, np.uint8)
    for number, members in (LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s"):
        single = tiktoken.Encoding("members", pat_str=members, special_tokens={}, mergeable_ranks={bytes([b]): b for b in range(256)})
        found = bytes(single.encode_ordinary(points)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = number
    return classes


def _symbols(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """What each byte does. `edges` has one value more and marks the first byte of each text and the end of the last."""
    classes = character_classes()
    one_byte = np.where(np.arange(256) < 128, classes[:256], INSIDE).astype(np.uint16)
    out, padded = one_byte[data], np.concatenate([data, np.zeros(4, np.uint8)])
    wide = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[wide] >= 0xE0) + (data[wide] >= 0xF0)
    points = data[wide].astype(np.int64) & (0x7F >> sizes)
    for k in (1, 2, 3):
        points = np.where(sizes > k, points << 6 | padded[wide + k] & 0x3F, points)
    out[wide] = classes[np.minimum(points, 0x10FFFF)]

    white = np.flatnonzero(out == WHITE)
    after = np.minimum(white + 1 + (data[white] >= 0xC0) + (data[white] >= 0xE0), len(data))
    last = white[~edges[after] & (np.append(out, WHITE)[after] != WHITE)]
    out[last] = np.where(data[last] == 32, LAST_SPACE, LAST_WHITE)

    quotes = np.flatnonzero(data == ord("'"))
    one, two = padded[quotes + 1], padded[quotes + 2]
    near = ~edges[quotes + 1]
    out[quotes[near & np.isin(one, list(b"stmd"))]] = SHORT
    long = np.isin(one.astype(np.int64) << 8 | two, [int.from_bytes(pair) for pair in (b"re", b"ve", b"ll")])
    out[quotes[near & long & ~edges[np.minimum(quotes + 2, len(data))]]] = LONG
    out[edges[:-1]] += FIRST
    return out


def slice_starts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each block of the texts' bytes, its end and the places where slices start in it."""
    state = NOTHING
    for at in range(0, len(data), BLOCK):
        stop = min(at + BLOCK, len(data))
        seen = data[at: stop + AHEAD]
        edges = np.zeros(len(seen) + 1, bool)
        edges[offsets[np.searchsorted(offsets, at): np.searchsorted(offsets, at + len(seen), "right")] - at] = True
        symbols = _symbols(seen, edges)[: stop - at]
        states = _AFTER[running(symbols), state]
        before = np.concatenate([[state], states[:-1]])
        state = states[-1]
        yield stop, at + np.flatnonzero(_STARTS[symbols, before])


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one slice: of all neighbours whose join is known, those of the lowest rank are joined first, from the left."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))  # of the part that starts at a byte
    heap = [(ranks[word[i: i + 2]], i, i + 2) for i in range(size - 1) if word[i: i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if not middle or middle >= stop or end[middle] != stop:  # one of the two has been joined with another part
            continue
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
        for a, b in (before[start], stop), (start, end[stop] if stop < size else 0):
            if a >= 0 and b and word[a:b] in ranks:
                heapq.heappush(heap, (ranks[word[a:b]], a, b))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at: end[at]]])
        at = end[at]
    return ids


class BytePairs(dict):
    """Packed ids (little-endian, four bytes each) of the slices met so far, and the bytes of every id."""

    def __init__(self, table: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, table.splitlines())}
        sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        sizes[list(self.ranks.values())] = [len(word) for word in self.ranks]
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.bytes = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.get)), np.uint8)

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(merge_pairs(word, self.ranks), "<u4").tobytes()
        if len(word) <= CACHED_BYTES and len(self) < CACHED_SLICES:
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The packed ids of each text; NULL counts as empty."""
        for a, b in row_slices(texts):
            data, offsets = text_bytes(texts[a:b])
            found: list[list[bytes]] = [[] for _ in range(b - a)]
            open_at = 0
            for stop, starts in slice_starts(data, offsets):
                starts = starts[np.searchsorted(starts, open_at, "right"):]  # the slice left open starts at open_at
                cuts = np.concatenate([[open_at], starts, [stop] * (stop == len(data))]).astype(np.int64)
                raw, places = data[open_at: cuts[-1]].tobytes(), (cuts - open_at).tolist()
                ids = [self[raw[i:j]] for i, j in zip(places, places[1:])]
                row = int(np.searchsorted(offsets, open_at, "right")) - 1
                bounds = np.searchsorted(cuts[:-1], offsets)
                while row < b - a and offsets[row] < cuts[-1]:
                    found[row].append(b"".join(ids[bounds[row]: bounds[row + 1]]))
                    row += 1
                open_at = int(cuts[-1])
            yield from map(b"".join, found)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token starts in its text's bytes, and where the last one ends."""
        return np.concatenate([[0], np.cumsum(self.ends[ids] - self.starts[ids])])

    def decode(self, ids: np.ndarray) -> Iterator[bytes]:
        """The text's bytes, part by part. An id without a rank stands for nothing."""
        for at in range(0, len(ids), BLOCK // 8):
            part = ids[at: at + BLOCK // 8]
            yield gather(self.bytes, self.starts[part], self.ends[part])[0].tobytes()


@lru_cache(2)
def byte_pairs(table: bytes) -> BytePairs:
    """The encoder of a rank file's content, made once in each worker."""
    return BytePairs(table)


def _table(ranks: str | None) -> bytes:
    with open(ranks or default_ranks(), "rb") as file:
        return file.read()


def encoded_tokens(text: str = "text", ranks: str | None = None) -> Column:
    """Tokens of a text column: struct of `ids` and `offsets`, where each token starts in the text's UTF-8 bytes.

    The offsets end with the text's length, so tokens i to j stand for bytes offsets[i] to offsets[j]. NULL and empty
    texts have no ids and the one offset 0.
    """
    table = _table(ranks)

    def encode(texts: pa.Array) -> pa.Array:
        pairs = byte_pairs(table)
        ids = [np.frombuffer(packed, "<u4").astype(np.int32) for packed in pairs.encode(texts)]
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(map(pairs.offsets, ids), pa.list_(pa.int64()))],
                                          ["ids", "offsets"])
    return F.arrow_udf(encode, "ids array<int>, offsets array<bigint>").asNondeterministic()(F.col(text))


def decoded_tokens(ids: str, ranks: str | None = None) -> Column:
    """The bytes that a column of id lists stands for; NULL for NULL. Any part of a list can be decoded by itself."""
    table = _table(ranks)

    def decode(lists: pa.Array) -> pa.Array:
        pairs = byte_pairs(table)
        return pa.array((b"".join(pairs.decode(np.array(found.as_py(), np.int64))) if found.is_valid else None for found in lists),
                        pa.binary())
    return F.arrow_udf(decode, "binary").asNondeterministic()(F.col(ids))


def token_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of what they decode to.

    Columns: doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit integers), decoded_sha256. Every row
    of `docs` gives one row, repeated ones too; other columns are not read. NULL and empty texts have no tokens.
    """
    table = _table(ranks)

    def digest(texts: pa.Array) -> pa.Array:
        pairs, counts, ids_sha, text_sha = byte_pairs(table), [], [], []
        for packed in pairs.encode(texts):
            counts.append(len(packed) // 4)
            ids_sha.append(hashlib.sha256(packed).hexdigest())
            decoded = hashlib.sha256()
            for part in pairs.decode(np.frombuffer(packed, "<u4")):
                decoded.update(part)
            text_sha.append(decoded.hexdigest())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])
    found = F.arrow_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string").asNondeterministic()("text")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of all documents."""
    return token_digests(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
