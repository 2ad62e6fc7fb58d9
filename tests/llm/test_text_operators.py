"""Small texts against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mallpulse.llm import (chat_format, decontamination, fingerprints, html_text, language, near_duplicates,
                           piece_codec, pieces, quality, token_counts)
from mallpulse.llm.words import words

WORDS = [a + b for a in "ka lo mi nu pe ra so tu".split() for b in "n r s t la mo".split()]
ODD = [None, "", " \n\t", "a", "Word", "x" * 70_000, "two  words ", "▁ é 漢字 🙂\x00", "<s>[INST] </s>"]


def prose(rng, n, vocabulary=WORDS):
    return " ".join(rng.choice(vocabulary) for _ in range(n)) + "."


def frame(spark, texts):
    """Documents with odd rows, a repeated row and an extra column."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", "x")], "doc_id long, text string, score string")


def test_words_match_a_regular_expression():
    texts = ["Ab cD\x0b ef", None, "", "x y z", "ab CD"]
    found = words(pa.array(texts))
    assert np.diff(found.rows).tolist() == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert found.hashes[0] == found.hashes[-2] and found.hashes[1] == found.hashes[-1]


def test_near_duplicates_match_all_pairs(spark, scratch_dir):
    rng = random.Random(4)
    base = [prose(rng, 120).split() for _ in range(6)]
    texts = [*ODD]
    for words_ in base:
        for _ in range(12):
            copy = list(words_)
            for _ in range(rng.randrange(12)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    got = near_duplicates.near_duplicates(frame(spark, texts), width=2, folder=f"{scratch_dir}/nd").collect()
    sets = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = set(zip(w, w[1:])) or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(sets[i]), root[i]) for i in sets}
    assert near_duplicates.near_duplicates(frame(spark, texts).limit(0), folder=f"{scratch_dir}/none").count() == 0


def test_benchmark_passages_are_found_and_others_are_not(spark):
    rng = random.Random(5)
    items = [prose(rng, n) for n in (20, 30, 30, 45)]
    changed = items[3].split()
    changed[0] = "other"
    texts = [*ODD, prose(rng, 50) + " " + items[1].upper() + " " + prose(rng, 9), " ".join(changed), prose(rng, 400), items[0][:40]]
    index = decontamination.benchmark_indexes(spark.createDataFrame([*enumerate(items), (9, None), (None, "x")], "item_id long, text string"))
    rows = frame(spark, texts).select("doc_id", F.explode(decontamination.benchmark_passages(index)).alias("m")).select("doc_id", "m.*").collect()
    n = len(ODD)
    assert {(r.doc_id, r.item_id, r.first_word) for r in rows} == {(n, 1, 50), (n + 1, 3, 0)}
    assert decontamination.benchmark_indexes(spark.createDataFrame([], "item_id long, text string")) == []


@pytest.mark.parametrize("n", [1, 4])
def test_pieces_round_trip_and_n_best_match_all_segmentations(n):
    vocabulary = pieces.Vocabulary.load(pieces.default_model())
    texts = pa.array([*ODD, "the thin ones", " leading", "▁mark"])
    found = piece_codec.encode_texts(vocabulary, texts, n)
    assert list(piece_codec.decode_pieces(vocabulary, found.field("pieces"))) == [t or "" for t in texts.to_pylist()]
    known = {p: s for p, s in zip(vocabulary.pieces[259:], vocabulary.scores[259:])}

    def cuts(rest):
        return [0.0] if not rest else [known[rest[:k]] + s for k in range(1, len(rest) + 1) if rest[:k] in known for s in cuts(rest[k:])]
    best = sorted(cuts(b" the thin ones"), reverse=True)[:n]
    row = found[len(ODD)].as_py()
    assert np.allclose([row["score"], *(a["score"] for a in row["alternatives"])], best)


def test_languages_are_told_apart_on_held_out_text(spark):
    rng = random.Random(6)
    tongues = {"one": WORDS[:24], "two": WORDS[24:]}
    docs = spark.createDataFrame([(i, prose(rng, 40, tongues[k]), k) for i, k in enumerate(["one", "two"] * 30)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    codes = model.identify(pa.array([prose(rng, 12, tongues["one"]), prose(rng, 12, tongues["two"]), None, "", "12 %"])).field("lang_pred").to_pylist()
    assert codes == ["one", "two", "und", "und", "und"]
    assert language.learn_languages(docs.limit(0)).identify(pa.array(["text"]))[0].as_py() == {"lang_pred": "und", "score": 0.0}


def test_quality_separates_junk_and_handles_odd_rows(spark):
    rng = random.Random(7)
    good, bad = [prose(rng, 60).capitalize() for _ in range(60)], [prose(rng, 60).upper().replace(" ", "!! ") for _ in range(15)]
    model = quality.learn_quality(frame(spark, good + bad + ODD))
    assert min(model.score(pa.array(good)).to_pylist()) > 0.5 > max(model.score(pa.array(bad)).to_pylist())
    assert model.score(pa.array([None, ""])).to_pylist() == [0, 0]
    assert quality.learn_quality(frame(spark, good).limit(0)).score(pa.array(good[:1])).to_pylist() == [0.5]


def test_chat_examples_read_back(spark):
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\s> <s>"), (1, 2, "user", None), (1, 3, "assistant", "b\n"),
             (2, 0, None, "alone"), (None, None, "a\nb%", "x")]
    examples = chat_format.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = examples.withColumn("turns", chat_format.read_turns()).orderBy("conv_id", "example").collect()
    said = {}
    for r in rows:
        said.setdefault(r.conv_id, []).append([tuple(t) for t in r.turns])
    assert said == {None: [[("a\nb%", "x")]], 1: [[t[2:] for t in turns[:2]], [(r, t or "") for _, _, r, t in turns[:4]]], 2: [[("", "alone")]]}
    assert [r.text[r.loss_start: r.loss_start + r.loss_length] for r in rows if r.conv_id == 1][1] == "b\n"


def test_fingerprints_follow_shared_text():
    rng = random.Random(8)
    a, b = prose(rng, 400), prose(rng, 400, WORDS[::-1][:20])
    names = fingerprints.phrase_names([a, "zz " + a, b, ""])
    assert len(np.intersect1d(names[0], names[1])) > 0.9 * len(np.unique(names[0])) and len(names[3]) == 0
    sketch = fingerprints._sketches([a, a, a[: len(a) // 2] + b[: len(b) // 2], b])
    assert fingerprints.likeness(sketch[0], sketch[1]) == 1
    assert fingerprints.likeness(sketch[0], sketch[2]) > 0.3 > fingerprints.likeness(sketch[0], sketch[3])


def test_next_text_wraps_around(spark):
    pairs = fingerprints.with_next_text(spark.createDataFrame([(i * 3, f"t{i}") for i in range(50)], "doc_id long, text string"), 7)
    got = {r.doc_id // 3: fingerprints.unpacked(pa.array([r.next_text]))[0].as_py() for r in pairs.collect()}
    assert got == {i: f"t{(i + 1) % 50}" for i in range(50)}


def test_main_text_leaves_out_page_furniture():
    page = """<body><header><a href=/>Home</a></header><div class="cookie-notice">Yes, we use them</div><article><h1>T &amp; U</h1>
    <p>First, with <b>bold</b>&nbsp;text.<p>Second <a title="a > b" href=x>link</a>, here.</article><div id=comments><p>Nice, very, nice</p></div>
    <script>var a = "<p>no</p>"</script><footer>end</footer></body>"""
    assert html_text.main_text(page) == "T & U\nFirst, with bold text.\nSecond link, here."
    assert [html_text.main_text(x) for x in ("", "plain", "<p>a", "<" * 5)] == ["", "plain", "a", "<<<<<"]


@pytest.mark.parametrize("outer, inner", [("article", "section"), ("div", "div"), ("article", "div><section")])
def test_main_text_keeps_short_sections(outer, inner):
    long, short = ["Long, " * 300 + str(k) for k in range(5)], ["Heading", "A short end."]
    close = "></".join(inner.split("><")[::-1])
    parts = "".join(f"<{inner}>" + "".join(f"<p>{t}</p>" for t in texts) + f"</{close}>" for texts in (long, short))
    page = f"<body><nav><a href=/>Home</a></nav><{outer}>{parts}<div><p><a href=/x>Elsewhere</a></p></div></{outer}></body>"
    got = html_text.main_text(page).split("\n")
    assert got[:7] == long + short and "Home" not in got


def test_main_text_leaves_out_long_attributes():
    page = f"""<body><div data-a='{"<b>x</b> " * 2000}' data-b="1 > 0"><p>Text.</p></div></body>"""
    assert html_text.main_text(page) == "Text."
    assert html_text.main_text('<p title="open>Text.</p>') == "Text."


def test_token_totals_at_every_limit(spark):
    lengths = [0, 3, 3, 5, 2000, 70_000]
    limits = token_counts.context_limits(spark.createDataFrame([(n,) for n in lengths], "n long").groupBy(F.col("n").alias("n_tokens")).agg(F.count("*").alias("n_docs")))
    for limit in (0, 1, 3, 4, 1999, 2000, 5000, 80_000):
        assert token_counts.tokens_at_limit(limits, limit) == sum(min(n, limit) for n in lengths)
    assert {r.n_tokens: r.tokens_cut for r in limits.collect()} == {n: sum(min(m, n) for m in lengths) for n in lengths}
    counts = frame(spark, ODD).select(token_counts.token_count()).collect()
    assert counts[0][0] == 0 and counts[3][0] == 1
