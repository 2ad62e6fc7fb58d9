"""Language identification by piece unigrams, summed over all segmentations of a text.

Every language has its own probabilities of the pieces of one fixed public vocabulary. The probability of a
word is the sum over all ways to cut it into pieces, which a forward pass over the piece lattice gives without
listing them, and a text goes to the language under which it is most probable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.pieces import Lattice, Vocabulary, default_model
from mallpulse.llm.sampling import sample_ids
from mallpulse.llm.words import BLOCK, gather, parts, row_slices, words

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 1500  # bound of the sample that the piece probabilities are learned from
ROUNDS = 3
LONG_BYTES = 32  # longer words get lattices of their own, as their probabilities may be out of a double's range
PART_BYTES = 1 << 14  # bounds the lattice of one word: what is longer without a space is scored part by part
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _lattices(vocabulary: Vocabulary, texts: pa.Array) -> Iterator[tuple]:
    """(distinct word parts, their lattices, row offsets): parts are numbered as in the concatenated lattices."""
    found = words(texts)
    start, end, word = parts(found.data, found.starts, found.ends, PART_BYTES)
    if len(start) == len(found.starts):
        keys = found.hashes
    else:
        keys = found.hashes[word] * np.uint64(31) + np.arange(len(start)).astype(np.uint64) - np.searchsorted(word, word).astype(np.uint64)
    _, first, number = np.unique(keys, return_index=True, return_inverse=True)
    long = end[first] - start[first] > LONG_BYTES
    order = np.argsort(long, kind="stable")  # long words share lattices of their own
    first, number, n_short = first[order], np.argsort(order)[number], len(long) - int(long.sum())
    data, offsets = gather(_LOWER[found.data], start[first], end[first])
    data, offsets = np.insert(data, offsets[:-1], 32), offsets + np.arange(len(offsets))
    made, at = [], 0
    while at < len(first):
        stop = int(np.searchsorted(offsets, offsets[at] + BLOCK // 8, "right")) - 1
        stop = min(stop, n_short) if at < n_short else stop
        made.append(Lattice(vocabulary, data[offsets[at]: offsets[stop]], offsets[at: stop + 1] - offsets[at]))
        at = stop
    return number, made, np.searchsorted(word, found.rows)


def _in_range(words: Lattice, logs: np.ndarray) -> bool:
    """Whether the least probable word possible in these lattices is still a normal double."""
    return int((words.last - words.first).max()) * logs.min() > np.log(np.finfo(float).tiny)


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    languages: list[str]
    weights: np.ndarray  # [piece, language]

    def identify(self, texts: pa.Array) -> pa.Array:
        """Struct of the most probable language and its posterior probability for each text."""
        codes, shares = [], []
        for a, b in row_slices(texts, 4 * BLOCK):
            part = texts[a:b]
            scores = self._log_probabilities(part)
            known = _with_letters(part) & bool(self.languages)
            if self.languages:
                best = scores.argmax(1)
                share = 1 / np.exp(scores - scores[np.arange(len(best)), best][:, None]).sum(1)
                codes += [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
                shares.append(np.where(known, share, 0.0))
            else:
                codes += [UNKNOWN] * len(part)
                shares.append(np.zeros(len(part)))
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate([np.zeros(0), *shares]))],
                                          ["lang_pred", "score"])

    def _log_probabilities(self, texts: pa.Array) -> np.ndarray:
        number, lattices, rows = _lattices(self.vocabulary, texts)
        if not lattices or not self.languages:
            return np.zeros((len(texts), len(self.languages)))
        weights = np.log(self.weights)
        logs = np.concatenate([np.log(x.totals(self.weights)[x.last]) if _in_range(x, weights) else x.log_totals(weights)[x.last]
                               for x in lattices])
        total = np.concatenate([np.zeros((1, logs.shape[1])), np.cumsum(logs[number], 0)])
        return total[rows[1:]] - total[rows[:-1]]


def _with_letters(texts: pa.Array) -> np.ndarray:
    plain = np.asarray(pa.compute.match_substring_regex(texts.cast(pa.large_string()), r"\p{L}").fill_null(False))
    return plain.astype(bool)


def _piece_counts(vocabulary: Vocabulary, languages: list[str], weights: np.ndarray):
    place, logs = {name: k for k, name in enumerate(languages)}, np.log(weights)

    def run(batches):
        total = np.zeros((len(vocabulary.pieces), len(languages)))
        for batch in batches:
            for a, b in row_slices(batch.column(1), 2 * BLOCK):
                number, lattices, rows = _lattices(vocabulary, batch.column(1)[a:b])
                lang = np.array([place[x] for x in batch.column(0)[a:b].to_pylist()])
                counts = np.zeros((int(number.max()) + 1 if len(number) else 0, len(languages)))
                np.add.at(counts, (number, np.repeat(lang, np.diff(rows))), 1)
                at = 0
                for x in lattices:
                    uses = counts[at: at + len(x.last)]
                    total += x.expected(weights, uses) if _in_range(x, logs) else x.log_expected(logs, uses)
                    at += len(x.last)
        piece, column = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(column, pa.int32()), pa.array(total[piece, column])],
                                         ["piece", "language", "uses"])
    return run


def learn_languages(docs: DataFrame, model: str | None = None, per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn piece probabilities from the columns text and lang by expectation-maximisation.

    At most ``per_language`` documents of each language are used, chosen by a hash of doc_id, so time and memory
    do not grow with the table. Rows without text, lang or doc_id are left out.
    """
    vocabulary = Vocabulary.load(model or default_model())
    known = docs.select("doc_id", "lang", "text").where("text is not null and lang is not null and doc_id is not null")
    chosen = sample_ids(known.select("doc_id", "lang"), "lang", per_language).distinct()
    # The ids of the sample are bounded, so they go to the texts; a repeated doc_id counts once.
    sample = known.join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min("text").alias("text")).select("lang", "text").persist()
    languages = sorted(r[0] for r in sample.select("lang").distinct().collect())
    weights = np.repeat(np.exp(vocabulary.scores)[:, None], len(languages), 1)
    for _ in range(ROUNDS if languages else 0):
        uses = np.full(weights.shape, 0.1)
        for r in sample.mapInArrow(_piece_counts(vocabulary, languages, weights), "piece int, language int, uses double") \
                .groupBy("piece", "language").agg(F.sum("uses").alias("uses")).collect():
            uses[r.piece, r.language] += r.uses
        weights = uses / uses.sum(0)
    sample.unpersist()
    return LanguageModel(vocabulary, languages, weights)


def identify_language(model: LanguageModel, text: str = "text") -> Column:
    """Struct (lang_pred, score) for a text column: the likeliest language and its posterior probability.

    A text that is NULL or has no letter gets ``und`` and 0; so does every text if no language was learned.
    """
    def identify(texts: pa.Array) -> pa.Array:
        return model.identify(texts)
    return F.arrow_udf(identify, "lang_pred string, score double").asNondeterministic()(F.col(text))


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three folds of four.

    Columns: doc_id, held_out (whether the document is in the fold that is not learned from), lang_pred, score.
    """
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify_language(model).alias("found")) \
        .select("doc_id", "held_out", "found.lang_pred", "found.score")
