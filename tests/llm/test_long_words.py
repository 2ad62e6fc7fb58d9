"""Words of a thousand bytes and more, without a space, are cut into pieces and scored whole."""

import heapq

import numpy as np
import pyarrow as pa
import pytest

from mallpulse.llm import language, piece_codec
from mallpulse.llm.pieces import Lattice, Vocabulary, default_model


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(default_model())


def _lattice(vocabulary, *texts: bytes) -> Lattice:
    return Lattice(vocabulary, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))


@pytest.mark.parametrize("word", ["abcdefgh" * 130, "https://made.up/" + "Query=7&" * 150, "长城" * 200])
def test_the_best_cuts_of_a_long_word_are_found(vocabulary, word):
    found = piece_codec.encode_texts(vocabulary, pa.array([word]), 3)
    assert list(piece_codec.decode_pieces(vocabulary, found.field("pieces"))) == [word]
    lattice = _lattice(vocabulary, b" " + word.encode())
    best = {0: [0.0]}  # the three best scores of every prefix
    for start, end, piece in sorted(zip(lattice.start, lattice.end, lattice.piece), key=lambda edge: edge[1]):
        best[end] = heapq.nlargest(3, best.get(end, []) + [score + vocabulary.scores[piece] for score in best[start]])
    row = found[0].as_py()
    assert [row["score"], *(a["score"] for a in row["alternatives"])] == pytest.approx(best[int(lattice.last[0])])


def test_equally_good_cuts_do_not_multiply(vocabulary):
    row = piece_codec.encode_texts(vocabulary, pa.array(["a" * 5000]), 3)[0].as_py()
    assert len(row["alternatives"]) == 2


def test_sums_in_logarithms_equal_plain_ones(vocabulary):
    words = _lattice(vocabulary, b" hello", b" theory")
    weights = np.exp(vocabulary.scores)[:, None] * [1.0, 0.5]
    counts = np.array([[2.0, 1.0], [1.0, 3.0]])
    assert np.allclose(words.log_totals(np.log(weights)), np.log(words.totals(weights)))
    assert np.allclose(words.log_expected(np.log(weights), counts), words.expected(weights, counts))


def test_a_long_word_has_the_score_of_all_its_cuts(vocabulary):
    weights = np.exp(vocabulary.scores)[:, None] * [0.5, 1.0]
    model = language.LanguageModel(vocabulary, ["a", "b"], weights)
    word = "unbelievable" * 100
    logs = model._log_probabilities(pa.array([word, "short words"]))
    whole = _lattice(vocabulary, b" " + word.encode()).log_totals(np.log(weights))[-1]
    assert np.isfinite(logs).all() and np.allclose(logs[0], whole)
    assert model.identify(pa.array([word]))[0].as_py() == {"lang_pred": "b", "score": pytest.approx(1.0)}
