"""Documents with unusual columns and lengths. All texts are made up for the tests."""

import random
import tracemalloc

import corpus_pipeline
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mallpulse.llm import decontamination, language, near_duplicates
from tests.llm.test_text_operators import prose


def test_stages_keep_columns_that_share_names_with_their_own(spark, scratch_dir):
    rng = random.Random(1)
    rows = [(i, prose(rng, 80), "en" if i % 2 else "de", i, i, i, i) for i in range(60)] + [(0, prose(rng, 80), "en", 0, 0, 0, 0), (61, None, None, 1, 1, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good int, _score int, found int, doc int")
    spark.createDataFrame([(1, prose(random.Random(2), 30))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns
        assert all(r.good == r._score == r.found == r.doc for r in kept.collect())


def test_a_long_unusual_word_has_a_finite_language_score():
    vocabulary = language.Vocabulary.load(language.default_model())
    weights = np.full((len(vocabulary.pieces), 2), 1e-12)
    model = language.LanguageModel(vocabulary, ["a", "b"], weights)
    found = model.identify(pa.array(["Ω" * 500, "plain text after it"])).field("score").to_pylist()
    assert np.allclose(found, 0.5)


def test_distant_passages_take_little_memory():
    rng = random.Random(3)
    item = prose(rng, 40)
    index = decontamination.BenchmarkIndex([[7]], [decontamination.shingles(decontamination.words(pa.array([item])).hashes, 5)], 5, 80)
    text = f"{item} {'filler words and more ' * 50_000}{item}"
    tracemalloc.start()
    found = index.find(pa.array([text])).to_pylist()[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(m["item_id"], m["similarity"], m["first_word"]) for m in found] == [(7, 1.0, 0)]
    assert peak < 60e6


def test_equal_items_are_found_under_each_id(spark):
    rng = random.Random(4)
    one, other = prose(rng, 30), prose(rng, 30)
    items = spark.createDataFrame([(5, one), (2, one), (2, one), (9, other), (None, one), (4, None)], "item_id int, text string")
    docs = spark.createDataFrame([(1, f"{prose(rng, 50)} {one}"), (2, one + " " + other), (3, None)], "doc_id long, text string")
    found = docs.select("doc_id", decontamination.benchmark_passages(decontamination.benchmark_indexes(items)).alias("m")).collect()
    assert {r.doc_id: sorted(m.item_id for m in r.m) for r in found} == {1: [2, 5], 2: [2, 5, 9], 3: []}


def test_only_similar_documents_share_lists(spark):
    rng = random.Random(6)
    sets = [set(rng.sample(range(150), 50)) for _ in range(100)]
    for size in range(2, 90):  # each followed by a set that is just similar enough
        one = set(rng.sample(range(10_000), size))
        sets += [one, one - set(rng.sample(sorted(one), size // 5))]
    order = {x: rng.randrange(1 << 60) for x in range(10_000)}
    rows = [(i, sorted(order[x] for x in s)[:near_duplicates.SKETCH]) for i, s in enumerate(sets)]
    found = spark.createDataFrame(rows, "id long, sketch array<long>").select("id", F.explode(near_duplicates._lists(80)).alias("list"))
    met = {(r.a, r.b) for r in found.toDF("a", "list").join(found.toDF("b", "list"), "list").where("a < b").select("a", "b").distinct().collect()}
    assert {(i, i + 1) for i in range(100, len(sets), 2)} <= met
    assert sum(b < 100 for _, b in met) < 3000  # of 4950 pairs that share a third of their words by chance
