"""Document quality without hand-made labels.

Simple labellers vote good, bad or nothing on every document. Expectation-maximisation estimates how reliable
each one is from how the votes agree, over the counts of all vote patterns in the corpus. The posterior labels
of a bounded sample then train a linear scorer over hashed byte trigrams, which scores every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.sampling import sample_ids
from mallpulse.llm.words import row_slices, text_bytes, words

BUCKETS = 1 << 12  # of hashed byte trigrams
SAMPLE = 4000  # documents that the scorer is trained on, half of them from each side where there are enough

#: name of each labeller's measure: bad from the first value on, good up to the second, no vote between
LABELLERS = {
    "symbols": (0.08, 0.03),  # share of bytes that are ASCII symbols other than . , ' " - ( ) : ;
    "capitals": (0.30, 0.10),  # share of ASCII letters that are capitals
    "repeats": (0.20, 0.04),  # share of words equal to the word before them
    "separators": (0.20, 0.05),  # share of words of one byte that is not a letter or digit
    "unended": (0.995, 0.98),  # share of words that do not end a sentence
    "long_words": (0.20, 0.05),  # share of words over 25 bytes
}
_GOOD, _BAD, _NONE = 0, 1, 2

_is = {name: np.zeros(256, np.int64) for name in ("symbol", "capital", "letter", "alnum", "stop")}
_is["symbol"][[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'\"-():;"]] = 1
_is["capital"][65:91] = 1
_is["letter"][[*range(65, 91), *range(97, 123)]] = 1
_is["alnum"][[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_is["stop"][[ord(c) for c in ".!?"]] = 1


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[offsets[1:]] - total[offsets[:-1]]


def measures(texts: pa.Array) -> np.ndarray:
    """One row per text, one column per labeller; a text without words has 1 everywhere."""
    data, offsets = text_bytes(texts)
    found = words(texts)
    n_words = np.diff(found.rows)
    same = np.zeros(len(found.hashes), bool)
    same[1:] = found.hashes[1:] == found.hashes[:-1]
    heads = found.rows[:-1][n_words > 0]
    same[heads] = False
    length = found.ends - found.starts
    single = (length == 1) & (_is["alnum"][found.data[found.starts]] == 0) if len(length) else same
    ending = _is["stop"][found.data[found.ends - 1]] if len(length) else same
    share = lambda part, whole: np.where(whole > 0, part / np.maximum(whole, 1), 0.0)
    out = np.stack([share(_sums(_is["symbol"][data], offsets), np.diff(offsets)),
                    share(_sums(_is["capital"][data], offsets), _sums(_is["letter"][data], offsets)),
                    share(_sums(same, found.rows), n_words), share(_sums(single, found.rows), n_words),
                    1 - share(_sums(ending, found.rows), n_words), share(_sums(length > 25, found.rows), n_words)], 1)
    out[n_words == 0] = 1
    return out


def votes(texts: pa.Array) -> pa.Array:
    """The votes of all labellers on each text as one base-3 number."""
    limits = np.array(list(LABELLERS.values()))
    out = []
    for a, b in row_slices(texts):
        m = measures(texts[a:b])
        vote = np.where(m >= limits[:, 0], _BAD, np.where(m <= limits[:, 1], _GOOD, _NONE))
        out.append(vote @ 3 ** np.arange(len(limits)))
    return pa.array(np.concatenate([np.zeros(0, np.int64), *out]), pa.int32())


def estimate_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a document with each vote pattern is good.

    A labeller's votes depend only on the document's class. The start takes every labeller as mostly right,
    which also settles which class is the good one.
    """
    vote = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    bad = (vote == _BAD).sum(1)
    good = np.where(bad > 0, 0.1, 0.9)
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            weight = share * counts
            log = np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.zeros(len(counts))
            for k in range(vote.shape[1]):
                chance = (np.bincount(vote[:, k], weight, 3) + 0.5) / (weight.sum() + 1.5)
                log += np.log(chance[vote[:, k]])
            logs.append(log)
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def _trigrams(data: np.ndarray) -> np.ndarray:
    x = data.astype(np.uint32)
    return ((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(20)


def trigram_shares(texts: pa.Array) -> pa.Array:
    """Root shares of the hashed trigrams of each text, as a list of BUCKETS floats."""
    rows = []
    for k in range(len(texts)):
        data, _ = text_bytes(texts[k: k + 1])
        counts = np.bincount(_trigrams(data), minlength=BUCKETS) if len(data) > 2 else np.zeros(BUCKETS)
        rows.append(np.sqrt(counts / max(1, counts.sum())).astype(np.float32))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BUCKETS), pa.array(np.concatenate(
        [np.zeros(0, np.float32), *rows])))


@dataclass
class QualityModel:
    """Weights of the trigram buckets and the bias; `score` is the probability that a text is good."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for k in range(len(texts)):
            data, _ = text_bytes(texts[k: k + 1])
            if len(data) > 2:
                counts = np.bincount(_trigrams(data), minlength=BUCKETS)
                out[k] = 1 / (1 + np.exp(-np.clip(np.sqrt(counts / counts.sum()) @ self.weights + self.bias, -500, 500)))
        return pa.array(out)


def _fit(x: np.ndarray, target: np.ndarray, rounds: int = 200, penalty: float = 1e-4) -> QualityModel:
    """Logistic regression on soft labels by accelerated gradient descent; both classes weigh the same."""
    if not len(x):
        return QualityModel(np.zeros(BUCKETS), 0.0)
    weight = np.where(target > 0.5, 1 / max(1, (target > 0.5).sum()), 1 / max(1, (target <= 0.5).sum()))
    weight = weight / weight.sum()
    w, v = np.zeros((2, x.shape[1] + 1), np.float32)
    weight = weight.astype(np.float32)
    for t in range(rounds):
        ahead = w + np.float32(t / (t + 3)) * (w - v)
        miss = (1 / (1 + np.exp(-np.clip(x @ ahead[:-1] + ahead[-1], -500, 500))) - target) * weight
        v, w = w, ahead - np.float32(2) * (np.append(miss @ x, miss.sum()) + np.float32(penalty) * np.append(ahead[:-1], np.float32(0)))
    return QualityModel(w[:-1], float(w[-1]))


def learn_quality(docs: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from the votes on all documents (columns doc_id, text); only ``sample`` of them train the scorer.

    An empty table gives a model that scores every text 0.5.
    """
    voted = docs.select("doc_id", F.arrow_udf(_vote, "int").asNondeterministic()("text").alias("votes")).persist()
    found = voted.groupBy("votes").count().orderBy("votes").collect()  # at most 3 ** labellers patterns
    patterns, counts = np.array([r[0] for r in found], np.int64), np.array([r[1] for r in found], float)
    good = estimate_posteriors(patterns, counts) if len(found) else counts
    posterior = docs.sparkSession.createDataFrame([(int(p), float(g)) for p, g in zip(patterns, good)], "votes int, good double")
    ranked = voted.join(F.broadcast(posterior), "votes").withColumn("accepted", F.col("good") > 0.5)
    chosen = sample_ids(ranked, "accepted", sample // 2).groupBy("doc_id").agg(F.first("good").alias("good"))
    # The ids of the sample are bounded, so they go to the texts; a repeated doc_id counts once.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.first("good").alias("good"), F.min("text").alias("text")) \
        .select("good", F.arrow_udf(_shares, "array<float>").asNondeterministic()("text").alias("x")).toArrow()
    voted.unpersist()
    parts = [np.asarray(chunk.flatten(), np.float32).reshape(-1, BUCKETS) for chunk in rows["x"].chunks]
    return _fit(np.concatenate([np.zeros((0, BUCKETS), np.float32), *parts]), rows["good"].to_numpy().astype(np.float32))


def _vote(texts: pa.Array) -> pa.Array:
    return votes(texts)


def _shares(texts: pa.Array) -> pa.Array:
    return trigram_shares(texts)


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Probability that a text is good. NULL and texts of fewer than three bytes get 0."""
    def score(texts: pa.Array) -> pa.Array:
        return model.score(texts)
    return F.arrow_udf(score, "double").asNondeterministic()(F.col(text))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document. Columns: doc_id, score, accepted (score of 0.5 or more)."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    scored = docs.select("doc_id", quality_score(learn_quality(docs)).alias("score"))
    return scored.withColumn("accepted", F.col("score") >= 0.5)
