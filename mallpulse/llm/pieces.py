"""The pieces of a public SentencePiece vocabulary and the lattice of all ways to cut texts into them."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np

from mallpulse.llm.words import EXACT, _BASE, _DOWN, _UP

SPACE_MARK = "▁"  # stands for a space inside pieces
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 20


def default_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Vocabulary:
    """Pieces as bytes, in which a space is a plain space; byte_ids[b] is the fallback piece of byte b."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model: str) -> Vocabulary:
        """Read a BPE model with byte fallback.

        Such a model scores a piece by its merge rank. The lattice needs log-probabilities, so a piece of rank
        r gets -log(r + 2), as if pieces followed Zipf's law; fallback bytes cost more than any piece.
        """
        from sentencepiece import SentencePieceProcessor

        reader = SentencePieceProcessor(model_file=model)
        n, pieces, byte_ids = len(reader), [], np.zeros(256, np.int32)
        scores = -np.log(np.arange(n) + 2.0)
        for i in range(n):
            text = reader.id_to_piece(i)
            if reader.is_byte(i):
                byte_ids[int(text[3:5], 16)] = i
                pieces.append(bytes([int(text[3:5], 16)]))
                scores[i] = -2 * np.log(n)
            else:
                special = reader.is_control(i) or reader.is_unknown(i)
                pieces.append(b"" if special else text.replace(SPACE_MARK, " ").encode())
        # Multiples of 2^-30 add up without rounding, so equally good segmentations have equal scores in any order.
        return cls(pieces, np.round(scores * 2.0**30) / 2.0**30, byte_ids)

    def __post_init__(self):
        self.index = None

    def _prepare(self):
        """Two tables from hash to piece: the second takes the pieces whose place in the first is taken."""
        fallback = set(self.byte_ids.tolist())
        ids = np.array([i for i, p in enumerate(self.pieces) if p and i not in fallback], np.int32)
        keys = np.zeros(len(self.pieces), np.uint64)
        for i in ids:
            data = np.frombuffer(self.pieces[i], np.uint8)
            keys[i] = (EXACT[data] * _UP[: len(data)]).sum(dtype=np.uint64) + np.uint64(len(data))
        self.lengths = sorted({len(self.pieces[i]) for i in ids})
        tables, rest = [], ids
        while len(rest):
            table = np.full(1 << _TABLE_BITS, -1, np.int32)
            table[self._place(keys[rest], len(tables))] = rest
            tables.append(table)
            rest = rest[table[self._place(keys[rest], len(tables) - 1)] != rest]
        self.index = keys, tables

    @staticmethod
    def _place(keys: np.ndarray, table: int) -> np.ndarray:
        return ((keys ^ np.uint64(table * 0x5851F42D4C957F2D)) * _SPREAD >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        keys, tables = self.index
        out = np.full(len(hashes), -1, np.int32)
        for number, table in enumerate(tables):
            left = np.flatnonzero(out < 0) if number else slice(None)
            found = table[self._place(hashes[left], number)]
            out[left] = np.where((found >= 0) & (keys[found] == hashes[left]), found, -1)
        return out

    def __getstate__(self):
        return self.pieces, self.scores, self.byte_ids

    def __setstate__(self, state):
        self.pieces, self.scores, self.byte_ids = state
        self.index = None


class Lattice:
    """All cuts of many short texts into pieces.

    Text u of n bytes has the nodes first[u] .. last[u] = first[u] + n. Edges are sorted by the distance of
    their end from the start of the text, so one pass over `levels` meets every node after all before it.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        if vocabulary.index is None:
            vocabulary._prepare()
        n, sizes = len(data), np.diff(offsets)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        left = np.repeat(offsets[1:], sizes) - np.arange(n)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(EXACT[data] * _UP[:n], out=total[1:])
        size = np.repeat([1, 2, 3, 4], [192, 32, 16, 16])[data]  # bytes of the character that starts here
        covered = (data & 0xC0) == 0x80
        at, found, length = [], [], []
        here = np.arange(n)
        for k in vocabulary.lengths:
            here = here[left[here] >= k]
            if not len(here):
                break
            ids = vocabulary.find((total[here + k] - total[here]) * _DOWN[here] + np.uint64(k))
            hit = np.flatnonzero(ids >= 0)
            at.append(here[hit])
            found.append(ids[hit])
            length.append(np.full(len(hit), k))
            covered[here[hit][size[here[hit]] == k]] = True
        for k in range(4):  # characters without a piece of their own are spelled byte by byte
            bare = np.flatnonzero(~covered & (size > k)) + k
            at.append(bare)
            found.append(vocabulary.byte_ids[data[bare]])
            length.append(np.ones(len(bare), np.int64))
        at, self.piece, length = np.concatenate(at), np.concatenate(found), np.concatenate(length)
        self.first = offsets[:-1] + np.arange(len(sizes))
        self.last = self.first + sizes
        level = at - offsets[owner[at]] + length
        start = at + owner[at]
        order = np.argsort(level * (n + len(sizes) + 1) + start + length)
        self.start, self.piece = start[order], self.piece[order]
        self.end = self.start + length[order]
        self.n_nodes, self.heads = n + len(sizes), None
        top = int(level.max()) if len(level) else 0
        self.levels = np.searchsorted(level[order], np.arange(1, top + 2))

    def steps(self):
        """(edges, first edge of each end node within them, end nodes), level by level."""
        for a, b in zip(self.levels[:-1], self.levels[1:]):
            if a < b:
                end = self.end[a:b]
                heads = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
                yield slice(a, b), heads, end[heads]

    def into(self, node: int) -> range:
        """The edges that end at a node."""
        if self.heads is None:
            heads = np.flatnonzero(np.append(True, self.end[1:] != self.end[:-1])) if len(self.end) else np.zeros(0, np.int64)
            self.heads, self.tails = np.zeros((2, self.n_nodes), np.int64)
            self.heads[self.end[heads]], self.tails[self.end[heads]] = heads, np.append(heads[1:], len(self.end))
        return range(self.heads[node], self.tails[node])

    def best(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Highest and second highest score of reaching each node, and the last edge of the highest."""
        high, second = np.full((2, self.n_nodes), -np.inf)
        high[self.first] = 0
        back = np.full(self.n_nodes, -1)
        weight = scores[self.piece]
        for edges, heads, nodes in self.steps():
            start, w = self.start[edges], weight[edges]
            reach = high[start] + w
            top = np.maximum.reduceat(reach, heads)
            sizes = np.diff(np.append(heads, len(reach)))
            chosen = np.maximum.reduceat(np.where(reach == np.repeat(top, sizes), np.arange(len(reach)), -1), heads)
            reach[chosen] = second[start[chosen]] + w[chosen]
            high[nodes], second[nodes], back[nodes] = top, np.maximum.reduceat(reach, heads), chosen + edges.start
        return high, second, back

    def follow(self, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces on the path of `back` to the end of every text, and the n + 1 offsets of the texts in them."""
        text, node, steps = np.arange(len(self.last)), self.last.copy(), []
        while True:
            going = node > self.first[text]
            text, node = text[going], node[going]
            if not len(text):
                break
            edge = back[node]
            steps.append((text, self.piece[edge]))
            node = self.start[edge]
        if not steps:
            return np.zeros(0, np.int32), np.zeros(len(self.last) + 1, np.int64)
        text, piece = (np.concatenate(x[::-1]) for x in zip(*steps))
        order = np.argsort(text, kind="stable")
        return piece[order], np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(self.last)))])

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sums over all cuts up to each node of the product of the pieces' weights; one column per set of weights."""
        out = np.zeros((self.n_nodes, weights.shape[1]))
        out[self.first] = 1
        for edges, heads, nodes in self.steps():
            out[nodes] = np.add.reduceat(out[self.start[edges]] * weights[self.piece[edges]], heads)
        return out

    def log_totals(self, logs: np.ndarray) -> np.ndarray:
        """Logarithms of `totals`, from the weights' logarithms: slower, and in range for texts of any length."""
        out = np.full((self.n_nodes, logs.shape[1]), -np.inf)
        out[self.first] = 0
        for edges, heads, nodes in self.steps():
            reach = out[self.start[edges]] + logs[self.piece[edges]]
            top = np.maximum.reduceat(reach, heads)
            sizes = np.diff(np.append(heads, len(reach)))
            out[nodes] = top + np.log(np.add.reduceat(np.exp(reach - np.repeat(top, sizes, 0)), heads))
        return out

    def log_expected(self, logs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Like `expected`, from the weights' logarithms."""
        before = self.log_totals(logs)
        after = np.full_like(before, -np.inf)
        after[self.last] = 0
        for a, b in zip(self.levels[:-1][::-1], self.levels[1:][::-1]):
            np.logaddexp.at(after, self.start[a:b], after[self.end[a:b]] + logs[self.piece[a:b]])
        text = np.searchsorted(self.first, self.start, "right") - 1
        uses = np.exp(before[self.start] + logs[self.piece] + after[self.end] - before[self.last][text]) * counts[text]
        return np.stack([np.bincount(self.piece, uses[:, k], len(logs)) for k in range(logs.shape[1])], 1)

    def expected(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all cuts, for texts that occur counts[text, column] times."""
        before = self.totals(weights)
        after = np.zeros_like(before)
        after[self.last] = 1
        for a, b in zip(self.levels[:-1][::-1], self.levels[1:][::-1]):
            np.add.at(after, self.start[a:b], after[self.end[a:b]] * weights[self.piece[a:b]])
        share = np.divide(counts, before[self.last], out=np.zeros_like(before[self.last]), where=before[self.last] > 0)
        text = np.searchsorted(self.first, self.start, "right") - 1
        uses = before[self.start] * weights[self.piece] * after[self.end] * share[text]
        return np.stack([np.bincount(self.piece, uses[:, k], len(weights)) for k in range(weights.shape[1])], 1)
