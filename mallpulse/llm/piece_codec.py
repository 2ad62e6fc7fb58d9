"""SentencePiece encoding with the n best segmentations, and decoding.

A forward Viterbi pass over the piece lattice gives the best score of every prefix. These scores are the exact
remaining cost for an A* search that runs backwards from the end, which therefore finds the segmentations in
order, best first. No piece spans the start of a word, so the lattice of a text is a chain of word lattices:
only the words whose second choice costs least can differ in the n best segmentations of the text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.pieces import Lattice, Vocabulary, default_model
from mallpulse.llm.words import BLOCK, EXACT, gather, parts, row_slices, span_hashes, text_bytes

PART_BYTES = 1 << 16  # bounds the lattice of one word: what is longer without a space is cut part by part
N_BEST = 3

ENCODED = ("pieces array<int>, score double, "
           "alternatives array<struct<score: double, edits: array<struct<at: int, dropped: int, pieces: array<int>>>>>")
_ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct([
    ("at", pa.int32()), ("dropped", pa.int32()), ("pieces", pa.list_(pa.int32()))])))]))


def segmentations(lattice: Lattice, text: int, high: np.ndarray, scores: np.ndarray, n: int) -> list[tuple[float, list[int]]]:
    """The n best cuts of one text of the lattice, best first, by A* from its end with the prefix scores `high`.

    Among equal costs the latest node comes first, so a search goes straight to the start, however many ways are equal.
    """
    first, heap, found, count = int(lattice.first[text]), [], [], 0
    heapq.heappush(heap, (-high[lattice.last[text]], 0, int(lattice.last[text]), 0.0, None))
    while heap and len(found) < n:
        cost, _, node, behind, path = heapq.heappop(heap)
        if node == first:
            pieces = []
            while path:
                pieces.append(path[0])
                path = path[1]
            found.append((-cost, pieces))
            continue
        for edge in lattice.into(node):
            piece, start = int(lattice.piece[edge]), int(lattice.start[edge])
            count += 1
            score = behind + scores[piece]
            heapq.heappush(heap, (-(high[start] + score), -count, start, score, (piece, path)))
    return found


class _Words:
    """Best pieces, score and loss of the second choice for the distinct words of some texts."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        self.vocabulary, self.blocks, self.memo = vocabulary, [], {}
        pieces, sizes, scores, losses, at = [np.zeros(0, np.int32)], [], [], [], 0
        while at < len(offsets) - 1:
            stop = int(np.searchsorted(offsets, offsets[at] + BLOCK // 4, "right")) - 1
            lattice = Lattice(vocabulary, data[offsets[at]: offsets[stop]], offsets[at: stop + 1] - offsets[at])
            high, second, back = lattice.best(vocabulary.scores)
            found, ends = lattice.follow(back)
            pieces.append(found)
            sizes.append(np.diff(ends))
            scores.append(high[lattice.last])
            losses.append(high[lattice.last] - second[lattice.last])
            self.blocks.append((at, lattice, high))
            at = stop
        self.pieces = np.concatenate(pieces)
        self.ends = np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))
        self.starts = self.ends - np.concatenate([np.zeros(0, np.int64), *sizes])
        self.scores, self.losses = np.concatenate([np.zeros(0), *scores]), np.concatenate([np.zeros(0), *losses])

    def choices(self, word: int, n: int) -> list[tuple[float, list[int]]]:
        if word not in self.memo:
            at, lattice, high = next(b for b in reversed(self.blocks) if b[0] <= word)
            self.memo[word] = segmentations(lattice, word - at, high, self.vocabulary.scores, n)
        return self.memo[word]

    def alternatives(self, words: np.ndarray, n: int) -> list[dict]:
        """The second to n-th best cuts of a text made of these words, as edits of the best one."""
        if n < 2 or not len(words):
            return []
        losses = self.losses[words]
        cheap = np.sort(np.argsort(losses, kind="stable")[: n - 1] if len(words) < 64 else np.argpartition(losses, n - 2)[: n - 1])
        places = np.cumsum(self.ends[words] - self.starts[words]) - (self.ends[words] - self.starts[words])
        mixed = [(0.0, ())]
        for k in cheap:
            choices = self.choices(int(words[k]), n)
            mixed = heapq.nsmallest(n, [(loss + choices[0][0] - score, edits + ((int(k), i),) if i else edits)
                                        for loss, edits in mixed for i, (score, _) in enumerate(choices)])
        total = self.scores[words].sum()
        return [{"score": total - loss, "edits": [
            {"at": int(places[k]), "dropped": int(self.ends[words[k]] - self.starts[words[k]]), "pieces": self.choices(int(words[k]), n)[i][1]}
            for k, i in edits]} for loss, edits in mixed[1:]]


def encode_texts(vocabulary: Vocabulary, texts: pa.Array, n: int) -> pa.Array:
    """Struct of the best pieces, their score, and the alternatives, for each text."""
    flat, ends, scores, others = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [np.zeros(0)], []
    for a, b in row_slices(texts, 2 * BLOCK):
        data, offsets = text_bytes(texts[a:b])
        filled = offsets[:-1][np.diff(offsets) > 0]
        offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        data = np.insert(data, filled, 32)  # a text starts like a word after a space
        heads = (data == 32) & (np.concatenate([[0], data[:-1]]) != 32)
        heads[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(heads)
        starts, stops, _ = parts(data, starts, np.append(starts[1:], len(data))[: len(starts)], PART_BYTES)
        _, one, word = np.unique(span_hashes(data, starts, stops, EXACT), return_index=True, return_inverse=True)
        known = _Words(vocabulary, *gather(data, starts[one], stops[one]))
        pieces, places = gather(known.pieces, known.starts[word], known.ends[word])
        rows = np.searchsorted(starts, offsets)
        flat.append(pieces)
        ends.append(places[rows[1:]] + ends[-1][-1])
        total = np.concatenate([[0], np.cumsum(known.scores[word])])
        scores.append(total[rows[1:]] - total[rows[:-1]])
        others += [known.alternatives(word[rows[k]: rows[k + 1]], n) for k in range(b - a)]
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(flat).astype(np.int32, copy=False))),
         pa.array(np.concatenate(scores)), pa.array(others, _ALTERNATIVES)], ["pieces", "score", "alternatives"])


def decode_pieces(vocabulary: Vocabulary, pieces: pa.Array) -> Iterator[str | None]:
    """The text of each list of pieces; None for a NULL list. Bytes that are no UTF-8 text become U+FFFD."""
    sizes = np.array([len(p) for p in vocabulary.pieces])
    table, starts = np.frombuffer(b"".join(vocabulary.pieces), np.uint8), np.cumsum(sizes) - sizes
    for listed in pieces:
        if listed.is_valid:
            ids = np.asarray(listed.values)
            data, _ = gather(table, starts[ids], starts[ids] + sizes[ids])
            yield data[1:].tobytes().decode("utf-8", "replace")
        else:
            yield None


def encode_pieces(model: str | None = None, n: int = N_BEST, text: str = "text") -> Column:
    """Encode a text column: struct of pieces, score and the next n - 1 best segmentations.

    Each alternative lists edits of the best pieces: from position ``at`` on, ``dropped`` pieces are replaced.
    A text with fewer segmentations has fewer alternatives. NULL and empty texts have no pieces and score 0.
    """
    vocabulary = Vocabulary.load(model or default_model())

    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(vocabulary, texts, n)
    return F.arrow_udf(encode, ENCODED).asNondeterministic()(F.col(text))


def decoded_text(pieces: str, model: str | None = None) -> Column:
    """The text that a column of piece lists stands for."""
    vocabulary = Vocabulary.load(model or default_model())

    def decode(lists: pa.Array) -> pa.Array:
        return pa.array(decode_pieces(vocabulary, lists), pa.string())
    return F.arrow_udf(decode, "string").asNondeterministic()(F.col(pieces))


def encode_documents(docs: DataFrame, model: str | None = None, n: int = N_BEST) -> DataFrame:
    """doc_id, pieces, score and alternatives of every document, and whether its pieces decode to its text.

    Encoding and decoding share one function, so that a task needs one Python worker and not two.
    """
    vocabulary = Vocabulary.load(model or default_model())

    def encode(texts: pa.Array) -> pa.Array:
        found = encode_texts(vocabulary, texts, n)
        same = [a == (b.as_py() or "") for a, b in zip(decode_pieces(vocabulary, found.field("pieces")), texts)]
        return pa.StructArray.from_arrays([*found.flatten(), pa.array(same, pa.bool_())], [*(f.name for f in found.type), "lossless"])
    encoded = F.arrow_udf(encode, ENCODED + ", lossless boolean").asNondeterministic()("text")
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*").withColumn("n_pieces", F.size("pieces"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best segmentations of every document."""
    return encode_documents(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
