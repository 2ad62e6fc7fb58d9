"""Fingerprints of documents by locally consistent parsing.

A text is cut into phrases by its content alone. Runs of equal symbols become one symbol; deterministic coin
tossing then turns each symbol into a small label that depends on it and its left neighbours, and phrases start
where labels peak. The hash of a phrase is its name, and the names are cut again, level by level. Equal
substrings get the same names at any offset, except for a few at their edges. A fingerprint is a bottom-k
sketch of the names of one level.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallpulse.llm.packing import packed, unpacked
from mallpulse.llm.words import mix
from mallpulse.operators.ranges import range_bounds, range_number

LEVELS = 3  # phrases of this level have about twenty characters
NAMES = 64  # names kept in a fingerprint
TOSSES = 3  # 64-bit names become labels under 128, then under 14, then under 8
SLICE = 1 << 20  # characters parsed at once
_PLACE = np.multiply.accumulate(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def _first_of_run(x: np.ndarray, heads: np.ndarray) -> np.ndarray:
    new = np.ones(len(x), bool)
    new[1:] = x[1:] != x[:-1]
    new[heads] = True
    return np.flatnonzero(new)


def _coarser(x: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of one level, and the first phrase of every text."""
    runs = _first_of_run(x, heads)
    length = np.diff(np.append(runs, len(x)))
    heads = np.searchsorted(runs, heads)
    x = np.where(length > 1, mix(x[runs] + length.astype(np.uint64)), x[runs])
    label = x
    for _ in range(TOSSES):
        left = np.empty_like(label)
        left[1:] = label[:-1]
        left[heads] = ~label[heads]  # a text's first symbol has no neighbour: it tosses against its opposite
        differ = label ^ left
        bit = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        label = bit * np.uint64(2) + ((label >> bit) & np.uint64(1))
    peak = np.zeros(len(x), bool)
    peak[1:-1] = (label[1:-1] > label[:-2]) & (label[1:-1] >= label[2:])
    peak[heads] = True
    after = heads + 1
    peak[after[after < len(x)]] = False  # no phrase of one symbol at the start of a text
    peak[heads] = True
    starts = np.flatnonzero(peak)
    place = np.arange(len(x)) - np.repeat(starts, np.diff(np.append(starts, len(x))))
    names = np.add.reduceat(mix(x) * _PLACE[place % 64], starts)
    return mix(names), np.searchsorted(starts, heads)


def phrase_names(texts: list[str], levels: int = LEVELS) -> list[np.ndarray]:
    """The names of the phrases of each text at one level, in order. An empty text has none."""
    filled = [t for t in texts if t]
    if not filled:
        return [np.zeros(0, np.uint64) for _ in texts]
    x = mix(np.frombuffer("".join(filled).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64))
    heads = np.concatenate([[0], np.cumsum([len(t) for t in filled])[:-1]])
    for _ in range(levels):
        x, heads = _coarser(x, heads)
    parts = iter(np.split(x, heads[1:]))
    return [next(parts) if t else np.zeros(0, np.uint64) for t in texts]


def _sketch(names: np.ndarray) -> np.ndarray:
    return np.unique((names >> np.uint64(32)).astype(np.uint32))[:NAMES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of text in common, from 0 to 1, as two sketches tell it; two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a, b)
    union = union[: max(min(NAMES, len(union)), 1)]
    common = len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / len(union)
    return 2 * common / (1 + common)


def _sketches(texts: list[str]) -> list[np.ndarray]:
    out, part, size = [], [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE:
            out += [_sketch(n) for n in phrase_names(part)]
            part, size = [], 0
    return out + [_sketch(n) for n in phrase_names(part)]


def _edited(text: str, following: str) -> str:
    cut = len(text) // 2
    return text[: len(text) - cut] + following[:cut]


def _compare(texts: pa.Array, following: pa.Array) -> pa.Array:
    own, after = ([t or "" for t in column.to_pylist()] for column in (texts, following))
    edited = [_edited(a, b) for a, b in zip(own, after)]
    different = dict.fromkeys([*own, *after, *edited])
    for text, sketch in zip(different, _sketches(list(different))):
        different[text] = sketch
    hexed = lambda s: s.astype(">u4").tobytes().hex()
    return pa.array([{"n_chars": len(a), "edited_sha256": hashlib.sha256(e.encode()).hexdigest(),
                      "fingerprint": hexed(different[a]), "edited_fingerprint": hexed(different[e]),
                      "near_edited": likeness(different[a], different[e]), "near_next": likeness(different[a], different[b])}
                     for a, b, e in zip(own, after, edited)], _COMPARED)


_COMPARED = pa.struct([("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                       ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def fingerprint(text: str = "text") -> Column:
    """Fingerprint of a text column as a hexadecimal string; empty for NULL and empty texts."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([s.astype(">u4").tobytes().hex() for s in _sketches([t or "" for t in texts.to_pylist()])], pa.string())
    return F.arrow_udf(run, "string").asNondeterministic()(F.col(text))


def with_next_text(docs: DataFrame, ranges: int = 256) -> DataFrame:
    """Pair every document with the next one by ascending doc_id; the first follows the last.

    Columns: doc_id, text, next_text, the texts packed. Equal ids are in the order of a hash of their texts, and
    rows without an id come first. Documents are cut into ranges of ids, so no task sorts them all; the last of
    each range gets the first of the next.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"))
    docs = docs.withColumn("range", range_number("key", range_bounds(docs, "key", ranges)))
    firsts = [tuple(r) for r in docs.groupBy("range").agg(F.min("key")).orderBy("range").collect()]
    follows = docs.sparkSession.createDataFrame([(r, k) for (r, _), (_, k) in zip(firsts, firsts[1:] + firsts[:1])], "range int, key long")
    place = F.xxhash64("text").alias("place")
    heads = docs.select("key", "text").join(F.broadcast(follows), "key").groupBy("range").agg(F.min_by("text", F.xxhash64("text")).alias("text")) \
        .select("range", packed().alias("head"))
    order = Window.partitionBy("range").orderBy("key", "place")
    ordered = docs.select("doc_id", "key", "range", place, packed().alias("text")).withColumn("after", F.lead("text").over(order))
    return ordered.join(heads, "range", "left").select("doc_id", "text", F.coalesce("after", "head").alias("next_text"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, and of the document with its second half replaced by text of the next one.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (how
    alike the document's fingerprint is to that of its edited text and of the next document).
    """
    pairs = with_next_text(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))

    def compare(texts: pa.Array, following: pa.Array) -> pa.Array:
        return _compare(unpacked(texts), unpacked(following))
    kind = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return pairs.select("doc_id", F.arrow_udf(compare, kind).asNondeterministic()("text", "next_text").alias("c")).select("doc_id", "c.*")
