"""Hard negatives: for an anchor and a positive, the rows of other labels that score close below the positive.

Anchors are searched in blocks, each against all rows, by thresholds. Since no score exceeds the product of two norms,
the small components of an anchor, as long as their norm times the largest norm stays below its threshold, cannot lift
a pair over it by themselves. They are left out of an inverted index, which lists for each dimension the anchors with a
component there. A row adds up its partial scores over these lists; pairs that the remaining norms cannot lift over the
threshold are dropped, and the scores of the others are completed. Thresholds start high and are lowered only for
anchors whose windows have not been filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallpulse.llm.vectors import matrix, whole_vectors
from mallpulse.operators.keys import assign_keys
from mallpulse.sources.tables import materialize, work_dir

SCALE = 256
ANCHORS = 1 << 15  # anchors searched at once, sent to every task
TILE = 512  # anchors and rows whose partial scores are added up together
WAITING = 1 << 20  # hits gathered before the best are picked
POSITIVE_LEVELS = (0.75, 0.625, 0.0)  # thresholds, as places in a window from its low end (0) to its high end (1)
NEGATIVE_LEVELS = (0.6, 0.0)
_HITS = "anchor long, window int, vec_id long, score long"


class AnchorIndex:
    """Some anchors with their open windows, and the inverted lists of their components."""

    def __init__(self, table: pa.Table, width: int, largest: float, level: float):
        windows = table["windows"].combine_chunks()
        self.anchor, self.vec_id, self.label = (table[name].to_numpy() for name in ("anchor", "vec_id", "label"))
        self.values = matrix(table["vector"], width)
        self.first = np.concatenate([[0], np.cumsum(windows.value_lengths().to_numpy(zero_copy_only=False))])
        self.window, self.low, self.high = (windows.flatten().field(name).to_numpy() for name in ("window", "low", "high"))
        self.limit = self.low + np.ceil(level * (self.high - self.low)).astype(np.int64)
        self.threshold = np.minimum.reduceat(self.limit, self.first[:-1])
        order = np.argsort(np.abs(self.values), axis=1, kind="stable")
        norms = np.sqrt(np.cumsum(np.take_along_axis(self.values, order, 1).astype(float) ** 2, axis=1))
        left_out = norms * largest < self.threshold[:, None] - 1  # one less: rounding never drops a pair
        self.rest = np.where(left_out, norms, 0).max(axis=1, initial=0)
        kept = np.ones(self.values.shape, bool)
        np.put_along_axis(kept, order, ~left_out, 1)
        self.tiles = [(at, [np.flatnonzero(column) for column in kept[at: at + TILE].T]) for at in range(0, len(kept), TILE)]

    def pairs(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Anchor, row and score of all pairs whose score reaches the anchor's threshold."""
        norms, columns = np.sqrt((rows.astype(float) ** 2).sum(axis=1)), rows.T.astype(float)
        for at, lists in self.tiles:
            values, threshold = self.values[at: at + TILE], self.threshold[at: at + TILE, None] - 1
            partial = np.zeros((len(values), len(rows)))
            for dimension, listed in enumerate(lists):
                if len(listed):
                    partial[listed] += values[listed, dimension, None] * columns[dimension]
            a, r = np.nonzero(partial + self.rest[at: at + TILE, None] * norms >= threshold)
            scores = np.einsum("ij,ij->i", values[a], rows[r])
            reached = scores >= self.threshold[at + a]
            yield at + a[reached], r[reached], scores[reached]


def _first(hits: list[tuple], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n best (place, score, vec_id) of each place in the windows' list: highest scores first, ties by vec_id."""
    place, score, vec_id = map(np.concatenate, zip(*hits))
    order = np.lexsort((vec_id, -score, place))
    place, score, vec_id = place[order], score[order], vec_id[order]
    best = np.arange(len(place)) - np.searchsorted(place, place) < n
    return place[best], score[best], vec_id[best]


def _search(points: DataFrame, table: pa.Table, n: int, same_label: bool, width: int, largest: float, level: float) -> DataFrame:
    """For each open window of the table's anchors, each task's n best rows that reach the level."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, hits, waiting = AnchorIndex(table, width, largest, level), [(np.zeros(0, np.int64),) * 3], 0
        for batch in batches:
            values, vec_id, label = matrix(batch["vector"], width), batch["vec_id"].to_numpy(zero_copy_only=False), batch["label"].to_numpy()
            for at in range(0, len(values), TILE):
                for a, r, score in index.pairs(values[at: at + TILE]):
                    r = r + at
                    wanted = ((index.label[a] == label[r]) == same_label) & (index.vec_id[a] != vec_id[r])
                    a, r, score = a[wanted], r[wanted], score[wanted]
                    count = index.first[a + 1] - index.first[a]
                    pair = np.repeat(np.arange(len(a)), count)
                    place = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count) + index.first[a][pair]
                    inside = (score[pair] >= index.limit[place]) & (score[pair] <= index.high[place])
                    hits.append((place[inside], score[pair][inside], vec_id[r][pair][inside]))
                    waiting += len(hits[-1][0])
                    if waiting > WAITING:
                        hits, waiting = [_first(hits, n)], 0
        place, score, vec_id = _first(hits, n)
        anchor = np.repeat(index.anchor, np.diff(index.first))[place]
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(index.window[place].astype(np.int32)), pa.array(vec_id), pa.array(score)],
                                         ["anchor", "window", "vec_id", "score"])
    return points.mapInArrow(search, _HITS)


def fill_windows(points: DataFrame, wanted: DataFrame, n: int, same_label: bool, levels: tuple, width: int, largest: float,
                 folder: str) -> DataFrame:
    """The n best rows of `points` in each window, all if there are fewer: anchor, window, rank, vec_id, score.

    `wanted` has one row for each anchor: anchor (numbers from 1 without gaps, or with gaps where anchors have no
    windows), vec_id, label, vector and windows, an array of (window, low, high) with the lowest and highest score.
    """
    spark, filled = points.sparkSession, []
    last = wanted.agg(F.max("anchor")).first()[0] or 0
    for number, level in enumerate(levels):
        hits = []
        for start in range(1, last + 1, ANCHORS):
            table = wanted.where(F.col("anchor").between(start, start + ANCHORS - 1)).toArrow()
            if table.num_rows:
                path = f"{folder}/hits-{number}-{start}"
                hits.append(materialize(_search(points, table, n, same_label, width, largest, level), path))
        if not hits:
            break
        everything = hits[0]
        for more in hits[1:]:
            everything = everything.unionByName(more)
        best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
        ranked = materialize(everything.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n), f"{folder}/ranked-{number}")
        if level == levels[-1]:
            filled.append(ranked)
            break
        full = ranked.where(F.col("rank") == n).select("anchor", "window")
        filled.append(ranked.join(full, ["anchor", "window"], "left_semi"))
        done = full.groupBy("anchor").agg(F.collect_set("window").alias("done"))
        still = wanted.join(done, "anchor", "left").withColumn("windows", F.filter(
            "windows", lambda w: ~F.coalesce(F.array_contains("done", w["window"]), F.lit(False))))
        wanted = materialize(still.where(F.size("windows") > 0).drop("done"), f"{folder}/open-{number}")
    out = spark.createDataFrame([], _HITS + ", rank int")
    for part in filled:
        out = out.unionByName(part)
    return out


def hard_negatives(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = SCALE, folder: str | None = None) -> DataFrame:
    """Rows that a model should learn to tell from an anchor's positives.

    `rows` has vec_id, label (whole numbers) and embedding; components become floor(scale * x), and a score is the inner
    product with the anchor. Higher scores come first, ties by smaller vec_id. An anchor's positives are the first
    `n_positives` other rows of its label; a positive's negatives are the first `n_negatives` rows of other labels that
    score from `low` to `high` percent of the positive. Where there are fewer, all count.
    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows without a vec_id or label, and rows without a vector or with a NULL or non-finite component, take no part.
    Shorter vectors count as ending in zeros. Rows that repeat a vec_id stay rows of their own, but are never each
    other's positives. No anchors, or an empty table, give no rows. Other columns are not read.

    One block of ANCHORS anchors at a time is sent to the tasks, each of which keeps its best rows for every window.
    """
    spark = rows.sparkSession
    folder = folder or work_dir(spark, "hard-negatives")
    usable = whole_vectors(rows.where("vec_id is not null and label is not null"), scale, "embedding", vec_id=F.col("vec_id").cast("long"),
                           label=F.col("label").cast("long"), is_anchor=F.coalesce(is_anchor, F.lit(False)))
    squares = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    points = materialize(usable.withColumn("norm", F.sqrt(squares)), f"{folder}/points")
    width, largest = points.agg(F.max(F.size("vector")), F.max("norm")).first()
    anchors = materialize(assign_keys(points.where("is_anchor"), "vec_id", 0, "anchor"), f"{folder}/anchors") \
        .select("anchor", "vec_id", "label", "vector", "norm")

    def window(number: Column, lowest: Column, highest: Column) -> Column:
        return F.struct(number.cast("int").alias("window"), lowest.cast("long").alias("low"), highest.cast("long").alias("high"))

    reach = F.ceil(F.col("norm") * F.lit(largest or 0.0)) + 1
    everyone = anchors.withColumn("windows", F.array(window(F.lit(0), -reach, reach)))
    positives = materialize(fill_windows(points, everyone, n_positives, True, POSITIVE_LEVELS, width or 0, largest or 0.0, f"{folder}/positives")
                            .select("anchor", F.col("rank").alias("window"), F.col("vec_id").alias("positive_id"),
                                    F.col("score").alias("positive_score")), f"{folder}/positives/all")
    share = F.col("positive_score")
    windows = positives.withColumn("w", window(F.col("window"), F.ceil(share * low / 100), F.floor(share * high / 100))) \
        .where("w.low <= w.high").groupBy("anchor").agg(F.sort_array(F.collect_list("w")).alias("windows"))
    wanted = materialize(anchors.join(windows, "anchor"), f"{folder}/negatives/wanted")
    negatives = fill_windows(points, wanted, n_negatives, False, NEGATIVE_LEVELS, width or 0, largest or 0.0, f"{folder}/negatives")
    return negatives.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}) \
        .join(positives, ["anchor", "window"]).join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor") \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
