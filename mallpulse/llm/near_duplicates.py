"""Groups of near-duplicate documents, found through bottom-k sketches and confirmed on full shingle sets.

Each document is a set of hashed word shingles; its sketch is the k smallest hashes. Inverted lists of
neighbouring retained values bring together documents whose sketches overlap, an estimate on the sketch of the union
drops most of the others, and the exact Jaccard similarity of the full sets decides.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.packing import packed_members, unpacked
from mallpulse.llm.words import row_slices, shingles, words
from mallpulse.operators.components import connected_components
from mallpulse.sources.tables import materialize, work_dir

SKETCH = 64  # retained hashes of each document
NEIGHBOURS = 75  # hundredths of similarity from which two sets hold neighbouring values in common
PAIRED, TRIPLED = 12, 9  # sets of up to 12 shingles are listed under pairs of neighbours, those of 9 or more under triples
SPREAD = 5.0  # standard deviations by which a sketch may understate a similarity
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 1 << 20  # documents and shingles compared with each other in one task

_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, sketch array<long>"


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for start, stop in row_slices(texts):
        found = words(texts[start:stop])
        for row in range(stop - start):
            yield np.unique(shingles(found.hashes[found.rows[row]: found.rows[row + 1]], width))


def _sketches(width: int):
    def run(batches):
        for batch in batches:
            ids, sizes, keys, kept = batch.column(0), [], [], []
            for s in _sets(batch.column(1), width):
                sizes.append(len(s))
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                kept.append(s[:SKETCH].view(np.int64))
            ends = np.cumsum([0] + [len(k) for k in kept]).astype(np.int32)
            values = pa.array(np.concatenate(kept) if kept else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), values)],
                ["doc_id", "n_shingles", "set_key", "sketch"])
    return run


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of sorted sets."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    use = shared[column]
    owner, column = owner[use], number[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((n, n), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    step = max(1, min(columns, max(64, (1 << 22) // n)))
    for low in range(0, columns, step):
        a, b = np.searchsorted(column, [low, low + step])
        present = np.zeros((n, step), np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        out += present @ present.T
    return out


def _likely(sketches: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of pairs that may be as similar, estimated on the sketch of their union."""
    common = _overlaps(sketches)
    size = np.array([len(s) for s in sketches])
    last = np.array([s[-1] if len(s) == SKETCH else np.iinfo(s.dtype).max for s in sketches], sketches[0].dtype)
    upto = np.stack([np.searchsorted(s, last, "right") for s in sketches])  # [a, b]: values of a up to b's last
    union = upto + upto.T - common
    return common >= similarity * union - SPREAD * np.sqrt(similarity * (1 - similarity) * np.maximum(union, 1))


def _first_linked(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric matrix reaches."""
    np.fill_diagonal(linked, True)
    label = np.arange(len(linked))
    while True:
        lowest = np.where(linked, label[None, :], len(label)).min(1)
        if (lowest == label).all():
            return label
        label = lowest


def _families(percent: int):
    """Documents of one task that have a likely partner, under a name made from all documents of their family.

    Two documents often meet in several tasks; the same family then has the same name and is compared once.
    """
    def run(table: pa.Table) -> pa.Table:
        ids, sketches = table["doc_id"].to_numpy(), table["sketch"].combine_chunks()
        values, ends = sketches.flatten().to_numpy().view(np.uint32), sketches.offsets.to_numpy()
        label = _first_linked(_likely(np.split(values, ends[1:-1] - ends[0]), percent / 100))
        found, names = [ids[:0]], []
        for first in np.flatnonzero(np.bincount(label) > 1):
            found.append(np.unique(ids[label == first]))
            name = int.from_bytes(hashlib.blake2b(found[-1].tobytes(), digest_size=8).digest(), "little", signed=True)
            names += [name] * len(found[-1])
        return pa.table({"family": pa.array(names, pa.int64()), "doc_id": np.concatenate(found)})
    return run


def _link_family(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets = list(_sets(unpacked(table["text"].combine_chunks()), width))
        common, size = _overlaps(sets).astype(np.int64), np.array([len(s) for s in sets])
        label = _first_linked((100 * common >= percent * (size[:, None] + size[None, :] - common)) & (common > 0))
        moved = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})
    return run


def _lists(percent: int) -> Column:
    """The inverted lists that a sketch belongs to.

    Single values of a small vocabulary's shingles are in many documents, three that are next to each other in hash
    order in few, so lists stay short in large tables. The n hashes that two sets have in common and the d that they
    have not lie in random order. From a similarity of 75 % and a set of TRIPLED values on, n is above 2 * (d + 1), so
    three common ones are neighbours in every union of up to SKETCH values. Among more values they are not by a chance
    of about 0.697 ** SKETCH at 80 %, or one in ten billion. Smaller sets always have two common neighbours, and as
    similar sets are of similar size, both are listed under pairs or both under triples.
    """
    if percent < NEIGHBOURS:
        return F.col("sketch")
    size = F.size("sketch")
    pairs = F.zip_with(F.slice("sketch", 1, size - 1), F.slice("sketch", 2, size - 1), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(F.slice(pairs, 1, size - 2), F.slice("sketch", 3, size - 2), lambda pair, c: F.xxhash64(pair, c))
    return F.when(size > PAIRED, triples).when(size >= TRIPLED, F.concat(pairs, triples)).when(size > 1, pairs)


def _tasks(members: DataFrame) -> DataFrame:
    """The comparison tasks of every document: doc_id, tasks array<struct<pivot, i, j>>.

    A large group is cut into blocks, and each pair of blocks is one task, so that no task's memory grows
    with the group and no pair of its documents is left out.
    """
    size = members.groupBy("pivot").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s")).where("n > 1")
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_ROWS), F.ceil(F.col("s") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 2, F.lit(0)))).alias("step")
    dealt = members.join(size.select("pivot", blocks.alias("blocks")), "pivot") \
        .select("pivot", "doc_id", own.alias("own"), "blocks", other) \
        .withColumn("other", F.when(F.col("blocks") == 1, 0).otherwise(
            F.col("step") + (F.col("step") >= F.col("own")).cast("int")))
    return dealt.groupBy("doc_id").agg(F.collect_list(F.struct(
        "pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))).alias("tasks"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, folder: str | None = None) -> DataFrame:
    """Connected groups of documents whose shingle sets have a Jaccard similarity of ``percent`` hundredths or more.

    ``docs`` needs the columns doc_id and text. Columns of the result, one row per doc_id: doc_id, n_shingles
    (distinct shingles of ``width`` words), component_id (smallest doc_id of its group), kept (whether it is
    that document). A text with fewer words is one shingle; a text without words, or NULL, has none and is
    alone. Rows that repeat a doc_id are one document with all their links. Rows without a doc_id form one
    result row with NULL component_id that is kept.
    """
    spark = docs.sparkSession
    folder = folder or work_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = materialize(docs.mapInArrow(_sketches(width), _SKETCH_SCHEMA), f"{folder}/sketches")
    # Equal sets are one class, compared once through its smallest document.
    classes = materialize(sketched.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
                          .agg(F.min("doc_id").alias("first_id")), f"{folder}/classes")
    listed = sketched.select("doc_id", "n_shingles", "set_key", _lists(percent).alias("lists")) \
        .join(classes.withColumnRenamed("first_id", "doc_id"), ["doc_id", "set_key"], "left_semi") \
        .select("doc_id", "n_shingles", F.explode("lists").alias("value"))
    listed = materialize(listed, f"{folder}/lists")
    # Lists with the same first document, in one random order of all documents, are compared as one group.
    pivots = listed.groupBy("value").agg(F.min(F.struct(F.xxhash64("doc_id"), F.col("doc_id").alias("id"))).alias("p"),
                                         F.count("*").alias("n")).where("n > 1").select("value", F.col("p.id").alias("pivot"))
    members = materialize(listed.join(pivots, "value").select("pivot", "doc_id", "n_shingles").distinct(), f"{folder}/members")
    # A first document that is itself listed in an earlier group hands its group over: copies of one text then
    # meet once instead of once for each first document among them.
    earlier = members.join(members.select(F.col("pivot").alias("doc_id")).distinct(), "doc_id") \
        .groupBy(F.col("doc_id").alias("pivot")).agg(F.min(F.struct(F.xxhash64("pivot"), F.col("pivot").alias("id"))).alias("p"))
    members = members.join(earlier, "pivot").select(F.col("p.id").alias("pivot"), "doc_id", "n_shingles").distinct()
    # The upper halves of the values are enough to tell which documents of a task are worth comparing in full.
    halves = F.transform("sketch", lambda x: F.shiftright(x, 32).cast("int")).alias("sketch")
    families = sketched.select("doc_id", halves).join(_tasks(members), "doc_id") \
        .select("doc_id", "sketch", F.explode("tasks").alias("task")).select("task.*", "doc_id", "sketch") \
        .groupBy("pivot", "i", "j").applyInArrow(_families(percent), "family long, doc_id long")
    families = materialize(families.distinct(), f"{folder}/families")
    # A packed text takes a third of the space of its shingle set, so texts travel and sets are made on arrival.
    links = packed_members(docs, families).join(families, "doc_id") \
        .groupBy("family").applyInArrow(_link_family(width, percent), "a long, b long")
    groups = materialize(connected_components(links, f"{folder}/components"), f"{folder}/groups")
    # A document's rows may belong to several classes if its doc_id repeats; ties between them are links too.
    own = sketched.join(classes, "set_key", "left").join(groups, F.col("first_id") == F.col("node"), "left")
    return own.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"),
        F.min(F.coalesce("component", "first_id", "doc_id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table by word pairs."""
    return near_duplicates(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"), width=2)
