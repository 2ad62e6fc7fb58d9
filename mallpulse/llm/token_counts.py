"""Token counts of a corpus for every context limit, from one exact histogram of document lengths."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: How texts are split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPAN = 1024  # lengths summed in one group


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(2)
def _encoding(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})


def token_count(ranks: str | None = None, text: str = "text") -> Column:
    """Number of byte-pair tokens of a text column; 0 for NULL."""
    with open(ranks or default_ranks(), "rb") as file:
        table = file.read()

    def count(texts: pa.Array) -> pa.Array:
        encode = _encoding(table).encode_ordinary
        return pa.array([len(encode(t.as_py())) if t.is_valid else 0 for t in texts], pa.int64())
    return F.arrow_udf(count, "long").asNondeterministic()(F.col(text))


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """Documents of each length: n_tokens, n_docs."""
    return docs.select(length.alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length would mean as a context limit.

    Columns: n_tokens (the limit), n_docs (of exactly that length), docs_from and tokens_from (documents at least
    that long and their tokens), tokens_cut (tokens left if every document is cut at the limit), docs_share
    (share of documents not longer than the limit, so the q-quantile is the first row with docs_share >= q).
    An empty histogram gives no rows.

    The suffix sums run within spans of lengths; the sums of whole spans are few, as they grow with the longest
    document and not with the corpus.
    """
    spans = histogram.withColumn("span", F.floor(F.col("n_tokens") / SPAN)).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    after = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    whole = spans.groupBy("span").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
    total = whole.agg(F.sum("d").alias("all_docs"), F.sum("t").alias("all_tokens"))
    whole = whole.select("span", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("docs_after"),
                         F.coalesce(F.sum("t").over(after), F.lit(0)).alias("tokens_after"))
    within = Window.partitionBy("span").orderBy(F.desc("n_tokens"))
    out = spans.join(whole, "span").withColumn("docs_from", F.col("docs_after") + F.sum("n_docs").over(within)) \
        .withColumn("tokens_from", F.col("tokens_after") + F.sum("tokens").over(within)).join(F.broadcast(total))
    return out.select(
        "n_tokens", "n_docs", "docs_from", "tokens_from",
        (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("docs_from")).alias("tokens_cut"),
        (1 - (F.col("docs_from") - F.col("n_docs")) / F.col("all_docs")).alias("docs_share"))


def tokens_at_limit(limits: DataFrame, limit: int) -> int:
    """Tokens left if every document is cut at any ``limit``, from the result of ``context_limits``."""
    longer = limits.where(F.col("n_tokens") >= limit).agg(F.min(F.struct("n_tokens", "docs_from", "tokens_from")).alias("r")).first().r
    everything = limits.agg(F.max("tokens_from")).first()[0] or 0
    return everything if longer is None else everything - longer.tokens_from + limit * longer.docs_from


def document_token_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return context_limits(length_histogram(docs, token_count()).persist())
