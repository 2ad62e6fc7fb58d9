"""Short codes for embedding vectors: each part of a vector becomes the number of a codebook entry near it.

The codebooks are learned from all vectors, in rounds: every part goes to its nearest entry, and every entry moves to
the mean of its parts. The nearest entry is searched among entries sorted by the sum of their components. For parts of
w components, (difference of sums)^2 / w is never more than the squared distance, so a search that starts at the part's
own sum and goes outwards can stop on a side once that bound exceeds the best distance so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.vectors import matrix, whole_vectors
from mallpulse.operators.relations import spread_join
from mallpulse.sources.tables import materialize, work_dir

SCALE = 4096
CODED = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry; of equally near ones the first."""
    width = parts.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sorted_entries, sums, own = entries[order], entries.sum(axis=1)[order], parts.sum(axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max // max(width, 1))
    code = np.full(len(parts), len(entries))
    above = np.searchsorted(sums, own)
    open_parts = {1: np.arange(len(parts)), -1: np.arange(len(parts))}  # still searched towards larger and smaller sums
    for step in range(len(entries)):
        for side, rows in open_parts.items():
            at = above[rows] + step if side == 1 else above[rows] - 1 - step
            rows, at = rows[(at >= 0) & (at < len(entries))], at[(at >= 0) & (at < len(entries))]
            near = (sums[at] - own[rows]) ** 2 <= width * best[rows]
            rows, at = rows[near], at[near]
            distance, entry = ((parts[rows] - sorted_entries[at]) ** 2).sum(axis=1), order[at]
            closer = (distance < best[rows]) | (distance == best[rows]) & (entry < code[rows])
            best[rows[closer]], code[rows[closer]] = distance[closer], entry[closer]
            open_parts[side] = rows
        if not any(map(len, open_parts.values())):
            break
    return code, best


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of the batch's vectors (part, vector, component), their entries and squared distances (part, vector)."""
    n_parts, _, width = codebooks.shape
    parts = matrix(batch["vector"], n_parts * width).reshape(-1, n_parts, width).transpose(1, 0, 2)
    found = [nearest_entries(part, book) for part, book in zip(parts, codebooks)]
    return parts, np.array([code for code, _ in found]), np.array([distance for _, distance in found])


def improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them; unused entries stay."""
    n_parts, n_entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts, n_entries, width + 1), np.int64)  # sums of components, then the number of parts
        for batch in batches:
            parts, codes, _ = _assigned(batch, codebooks)
            for total, part, code in zip(totals, parts, codes):
                np.add.at(total, code, np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], ["place", "total"])

    sums = vectors.select("vector").mapInArrow(add_up, "place long, total long") \
        .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals = np.zeros(n_parts * n_entries * (width + 1), object)  # exact whole numbers of any size
    for row in sums.collect():  # one row for each component of each entry
        totals[row.place] = int(row.total)
    totals = totals.reshape(n_parts, n_entries, width + 1)
    counts = totals[..., -1:]
    return np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), codebooks).astype(np.int64)


def vector_codes(rows: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6, scale: int = SCALE,
                 folder: str | None = None) -> DataFrame:
    """Code and squared error of every vector of `rows` (vec_id, label, embedding).

    Columns: vec_id; code, two hexadecimal digits for each part; error, the squared distance to the coded vector;
    label_error, the errors of all vectors with the same label, where NULL is a label too; codebooks_sha256, a digest
    of the final entries' components. All numbers are in units of 1 / scale.

    Codebooks start with the parts of the `n_entries` (up to 256) smallest vec_ids. Rows without a vector, or with a
    NULL or non-finite component, are left out; shorter vectors, empty ones too, count as ending in zeros. Rows that repeat a vec_id are
    coded one by one. An empty table gives no rows. Other columns are not read.
    """
    spark = rows.sparkSession
    folder = folder or work_dir(spark, "vector-codes")
    vectors = materialize(whole_vectors(rows, scale, "embedding", vec_id=F.col("vec_id"), label=F.col("label")), f"{folder}/vectors")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return spark.createDataFrame([], CODED)
    width = max(1, -(-longest // n_parts))
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(n_entries).select("vector").toArrow()
    codebooks = matrix(first["vector"], n_parts * width).reshape(-1, n_parts, width).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = improved(vectors, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, errors = _assigned(batch, codebooks)
            digits = codes.T.astype(np.uint8).tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array((digits[i: i + 2 * n_parts] for i in range(0, len(digits), 2 * n_parts)), pa.string()),
                 pa.array(errors.sum(axis=0))], ["vec_id", "label", "code", "error"])

    kinds = {field.name: field.dataType.simpleString() for field in vectors.schema}
    coded = materialize(vectors.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), f"{folder}/coded") \
        .withColumn("group", F.struct("label"))  # never NULL, so that rows without a label meet their total
    totals = coded.groupBy("group").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return spread_join(coded, totals, "group", "vec_id") \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return vector_codes(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
