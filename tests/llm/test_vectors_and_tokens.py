"""Vector codes, hard negatives and byte-pair tokens against direct computations. All rows are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mallpulse.llm import byte_pairs, token_counts
from mallpulse.llm.hard_negatives import hard_negatives
from mallpulse.llm.vector_codes import nearest_entries, vector_codes

EMBEDDINGS = "vec_id long, label int, embedding array<float>, error string, norm int"


def embeddings(spark, rng, n=400, width=16):
    """Clustered vectors with ties, copies, gaps and columns whose names the operators use themselves."""
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        label = rng.randrange(6)
        vector = [float(np.float32((a + rng.gauss(0, 0.7)) / 4)) for a in centres[label]]
        rows.append((i * 5, None if i % 41 == 0 else label, rows[-1][2] if i % 9 == 5 else vector, "x", 1))
    broken = [None, [None] * width, [math.nan] * width, [0.0] * (width - 1) + [math.inf]]
    rows += [(10_000 + i, 1, vector, "x", 1) for i, vector in enumerate(broken)] + [(20_000, 77, [0.25] * width, "x", 1)]
    return rows, spark.createDataFrame(rows, EMBEDDINGS)


def usable(rows, scale):
    return [(i, label, [math.floor(scale * x) for x in v]) for i, label, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]


def direct_codes(rows, n_parts=8, n_entries=16, rounds=6):
    kept = sorted(usable(rows, 4096))
    width = len(kept[0][2]) // n_parts
    parts = [[v[p * width: (p + 1) * width] for p in range(n_parts)] for _, _, v in kept]
    books = [[parts[k][p] for k in range(min(n_entries, len(kept)))] for p in range(n_parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            found = [nearest(row[p], book)[1] for row in parts]
            for k in range(len(book)):
                if members := [row[p] for row, entry in zip(parts, found) if entry == k]:
                    book[k] = [sum(column) // len(members) for column in zip(*members)]
    coded = [[nearest(row[p], books[p]) for p in range(n_parts)] for row in parts]
    totals = {}
    for (_, label, _), found in zip(kept, coded):
        totals[label] = totals.get(label, 0) + sum(d for d, _ in found)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), totals[label], digest)
                  for (i, label, _), found in zip(kept, coded))


def test_vector_codes_match_a_direct_computation(spark, scratch_dir):
    rows, df = embeddings(spark, random.Random(1))
    assert sorted(map(tuple, vector_codes(df, folder=f"{scratch_dir}/all").collect())) == direct_codes(rows)
    few = rows[:5]
    got = vector_codes(spark.createDataFrame(few, EMBEDDINGS), folder=f"{scratch_dir}/few").collect()
    assert sorted(map(tuple, got)) == direct_codes(few)


def test_vector_codes_of_odd_tables(spark, scratch_dir):
    assert vector_codes(spark.createDataFrame([(1, 1, None, "x", 1)], EMBEDDINGS), folder=f"{scratch_dir}/none").collect() == []
    rows = [(1, None, [1.0] * 16, "x", 1), (1, None, [1.0] * 16, "x", 1), (None, 2, [], "x", 1), (3, 2, [1.0] * 9, "x", 1)]
    got = vector_codes(spark.createDataFrame(rows, EMBEDDINGS), folder=f"{scratch_dir}/odd").collect()
    assert sorted((r.vec_id or 0, r.error, r.label_error) for r in got) == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (3, 0, 0)]


@pytest.mark.parametrize("spread", [3, 1000])
def test_nearest_entries_take_the_first_of_equally_near_ones(spread):
    rng = np.random.default_rng(2)
    entries, parts = rng.integers(-spread, spread, (40, 4)), rng.integers(-spread, spread, (3000, 4))
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    code, best = nearest_entries(parts, entries)
    assert (code == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def direct_negatives(rows, is_anchor, n_positives=5, n_negatives=3):
    kept = [r for r in usable(rows, 256) if r[1] is not None]
    out = []
    for anchor, label, v in (r for r in kept if is_anchor(r[0])):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in kept if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            near = [(i, -s) for s, i, other in scored if other != label and 50 * -minus <= 100 * -s <= 95 * -minus]
            out += [(anchor, positive, k + 1, i, -minus, s) for k, (i, s) in enumerate(near[:n_negatives])]
    return sorted(out)


def test_hard_negatives_match_all_pairs(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("mallpulse.llm.hard_negatives.ANCHORS", 7)  # several blocks of anchors
    rows, df = embeddings(spark, random.Random(3))
    want = direct_negatives(rows, lambda i: i % 50 == 0)
    assert len(want) > 100
    got = hard_negatives(df, F.col("vec_id") % 50 == 0, folder=f"{scratch_dir}/some").collect()
    assert sorted(map(tuple, got)) == want


def test_hard_negatives_of_odd_tables(spark, scratch_dir):
    _, df = embeddings(spark, random.Random(3), 30)
    assert hard_negatives(df.limit(0), F.lit(True), folder=f"{scratch_dir}/empty").count() == 0
    assert hard_negatives(df, F.col("vec_id") == -1, folder=f"{scratch_dir}/no-anchor").count() == 0
    # A lone label has no positives; a copy of the anchor's own id is none either; scores below zero have no window.
    rows = [(1, 1, [1.0, 0.0], "x", 1), (1, 1, [1.0, 0.0], "x", 1), (2, 1, [-1.0, 0.0], "x", 1), (3, 2, [-0.7, 0.0], "x", 1), (4, 3, [], "x", 1)]
    assert hard_negatives(spark.createDataFrame(rows, EMBEDDINGS), F.lit(True), folder=f"{scratch_dir}/odd").collect() == []


def library_tokens(texts):
    """Ids by the tokenizer library with its own pattern."""
    encoding = token_counts._encoding(byte_pairs._table(None))
    return [encoding.encode_ordinary(t or "") for t in texts]


def mixed_texts(rng):
    signs = [*"  \n\t'''sstmdrevel lLA9٣½ß漢字.,! 　\xa0\x85\x1c🙂\x00Ᲊ", "'re", "'ll", "'ve", " 's", "don't", "\r\n"]
    short = ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 40))) for _ in range(3000)]
    return [None, "", "'s", " 's", "'", "we've", *short, "a" * 5000, " " * 3000 + "x", "ab" * 1000 + "'s",
            "".join(rng.choice(signs) for _ in range(900_000))]  # longer than a block


def test_byte_pairs_equal_the_tokenizer_library():
    texts = mixed_texts(random.Random(5))
    found = [np.frombuffer(ids, "<u4").tolist() for ids in byte_pairs.byte_pairs(byte_pairs._table(None)).encode(pa.array(texts))]
    assert found == library_tokens(texts)


def test_single_functions_and_their_compositions_agree():
    rng = np.random.default_rng(1)
    steps = rng.integers(0, 2 * byte_pairs.FIRST, 1001).astype(np.uint16)
    state = 0
    for step, together in zip(steps, byte_pairs.running(steps)):
        state = byte_pairs._step(int(step), state)[0]
        assert byte_pairs._AFTER[together, 0] == state


def test_tokens_decode_to_their_text_and_can_be_cut(spark):
    texts = [None, "", "We've met  at 9 o'clock, 漢字🙂!\n\n", "x" * 300, "same", "same"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    tokens = df.select("doc_id", "text", byte_pairs.encoded_tokens().alias("t")).select("doc_id", "text", "t.*") \
        .withColumn("first", F.slice("ids", 1, 3)).withColumn("decoded", byte_pairs.decoded_tokens("ids")).withColumn("start", byte_pairs.decoded_tokens("first"))
    for r in tokens.collect():
        raw = (r.text or "").encode()
        assert r.decoded == raw and r.offsets[-1] == len(raw) and len(r.offsets) == len(r.ids) + 1
        assert r.start == raw[: r.offsets[min(3, len(r.ids))]]


def test_token_digests_of_every_row(spark):
    texts = mixed_texts(random.Random(6))[:200]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0), (3, texts[3], 0)]
    got = byte_pairs.token_digests(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")).collect()
    want = [(i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())
            for (i, t, _), ids in zip(rows, library_tokens([r[1] for r in rows]))]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert byte_pairs.token_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
