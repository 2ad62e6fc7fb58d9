"""Passages of benchmark items inside documents.

Item-sized windows slide over every document. The SimHash of a window finds the items within a Hamming radius
through a multi-index of fingerprint blocks, and the exact weighted similarity of word shingles decides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.words import row_slices, shingles, words

BITS, BLOCKS = 64, 8
RADIUS = 23  # windows at similarity 0.8 differ in 10 bits on average, with a deviation of 3
ITEM_BYTES = 1 << 25  # text of the items that one pass over the documents looks for
MOST_APART = 64  # windows further apart are compared by themselves, so what lies between takes no memory
MATCH = "array<struct<item_id: bigint, similarity: double, distance: int, first_word: int, n_words: int>>"
_MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("distance", pa.int32()),
                                  ("first_word", pa.int32()), ("n_words", pa.int32())]))


def _signs(hashes: np.ndarray) -> np.ndarray:
    """One column per fingerprint bit: 1 where the hash has the bit, else -1."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def _windows(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash, as 8 bytes, of each window of `size` shingles; a shingle weighs as often as it occurs."""
    origin = starts.min()
    total = np.cumsum(np.vstack([np.zeros((1, BITS), np.int32), _signs(hashes[origin: starts.max() + size])]), 0)
    return np.packbits(total[starts - origin + size] > total[starts - origin], axis=1)


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle lists."""
    _, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(where[: len(a)], minlength=where.max() + 1), np.bincount(where[len(a):], minlength=where.max() + 1)
    return np.minimum(x, y).sum() / np.maximum(x, y).sum()


@dataclass
class BenchmarkIndex:
    """Items as shingle lists, and for each fingerprint block and byte the items within the block's radius."""

    ids: list[list[int]]  # of all items with the same text
    items: list[np.ndarray]
    width: int
    percent: int

    def __post_init__(self):
        self.sizes = np.array([len(x) for x in self.items])
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.items]))
        self.prints = np.concatenate([np.zeros((0, 8), np.uint8), *(_windows(x, np.array([0]), len(x)) for x in self.items)])
        # Fingerprints within RADIUS differ in at most RADIUS // BLOCKS bits in one of the blocks.
        apart = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None, None] ^ self.prints[None])
        self.near = apart <= RADIUS // BLOCKS

    def find(self, texts: pa.Array) -> pa.Array:
        out = []
        for a, b in row_slices(texts):
            found = words(texts[a:b])
            for row in range(b - a):
                s = shingles(found.hashes[found.rows[row]: found.rows[row + 1]], self.width)
                n_words = int(found.rows[row + 1] - found.rows[row])
                out.append(self._matches(s, n_words) if len(s) and len(self.known) else [])
        return pa.array(out, _MATCH_TYPE)

    def _matches(self, hashes: np.ndarray, n_words: int) -> list[dict]:
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hits = np.concatenate([[0], np.cumsum(self.known[place] == hashes)])
        if hits[-1] == 0:
            return []  # no window shares a shingle with any item
        best: dict[int, dict] = {}
        for size in np.unique(self.sizes):
            long = min(int(size), len(hashes))
            inside = hits[long:] - hits[:-long]
            # A similar window has at least this many shingles that occur in some item.
            starts = np.flatnonzero(inside >= max(1, math.ceil(self.percent / 100 * size)))
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > MOST_APART) + 1):
                for low in range(0, len(run), 1024):
                    self._compare(hashes, run[low: low + 1024], long, np.flatnonzero(self.sizes == size), best)
        for match in best.values():
            match["n_words"] = min(n_words, match["n_words"] + min(self.width, n_words) - 1)
        return [{"item_id": item_id, **best[k]} for k in sorted(best) for item_id in self.ids[k]]

    def _compare(self, hashes, starts, long, items, best):
        prints = _windows(hashes, starts, long)
        near = np.zeros((len(starts), len(items)), bool)
        for block in range(BLOCKS):
            near |= self.near[prints[:, block], :, block][:, items]
        window, item = np.nonzero(near)
        distance = np.bitwise_count(prints[window] ^ self.prints[items[item]]).sum(1)
        for k in np.lexsort((window, distance)):
            if distance[k] > RADIUS:
                break
            number, start = int(items[item[k]]), int(starts[window[k]])
            similarity = _similarity(hashes[start: start + long], self.items[number])
            if similarity * 100 >= self.percent - 1e-9 and similarity > best.get(number, {"similarity": 0})["similarity"]:
                best[number] = {"similarity": float(similarity), "distance": int(distance[k]), "first_word": start, "n_words": long}


def benchmark_indexes(benchmark: DataFrame, width: int = 5, percent: int = 80) -> list[BenchmarkIndex]:
    """Indexes of all items (columns item_id, text), each over about ITEM_BYTES of text.

    Equal texts are looked for once and found under each of their ids; items without words or without an id cannot be found and are left out.
    """
    ids = F.sort_array(F.collect_set(F.col("item_id").cast("long")))
    items = benchmark.where("item_id is not null and text is not null").groupBy("text").agg(ids.alias("item_ids"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, out = -(-size // ITEM_BYTES), []
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).orderBy("item_ids").collect()
        found = words(pa.array([r.text for r in rows], pa.string()))
        lists = [shingles(found.hashes[found.rows[i]: found.rows[i + 1]], width) for i in range(len(rows))]
        use = [i for i, s in enumerate(lists) if len(s)]
        if use:
            out.append(BenchmarkIndex([rows[i].item_ids for i in use], [lists[i] for i in use], width, percent))
    return out


def benchmark_passages(indexes: list[BenchmarkIndex], text: str = "text") -> Column:
    """Array of the items found in a text column: item_id, similarity, distance in bits, first_word, n_words.

    Each item appears once, at its most similar window (the first of equals in fingerprint order). NULL and
    empty texts have none. An item shorter than a shingle is only found in a text of exactly its words.
    """
    def finder(index: BenchmarkIndex) -> Column:
        def find(texts: pa.Array) -> pa.Array:
            return index.find(texts)
        return F.arrow_udf(find, MATCH).asNondeterministic()(F.col(text))
    return F.concat(F.array().cast(MATCH), *(finder(index) for index in indexes))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item: doc_id and the columns of the match, one row per item."""
    root = data_dir.rstrip("/")
    indexes = benchmark_indexes(spark.read.parquet(f"{root}/benchmark.parquet"))
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.explode(benchmark_passages(indexes)).alias("found")) \
        .select("doc_id", "found.*")
