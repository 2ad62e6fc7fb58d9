"""Name-to-key resolution for batches of requests.

A lookup by name can match no row, one row or several.  The dimension is
first aggregated by its normalised name, so each request joins to at most one
row and a request is never duplicated, however ambiguous the name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.functions.text import name_key


def resolve_key(requests: DataFrame, dim: DataFrame, pairs, id_col: str, prefix: str,
                normalise=None) -> DataFrame:
    """Resolve each request to one id of ``dim``.

    ``pairs`` lists (request column, dimension column) pairs to match on.
    Text columns listed in ``normalise`` (dimension names) compare by
    :func:`name_key`; other columns compare as they are.  NULL never matches.
    Adds ``<prefix>_id`` (set when exactly one distinct id matches),
    ``<prefix>_matches`` (distinct ids matched) and ``<prefix>_status``
    ('ok', 'not_found' or 'ambiguous').
    """
    normalise = set(normalise or ())
    keys = [f"_{prefix}_k{i}" for i in range(len(pairs))]

    def norm(c, dim_col):
        c = F.col(c) if isinstance(c, str) else c
        return name_key(c) if dim_col in normalise else c

    d = dim.select(*[norm(dc, dc).alias(k) for (_, dc), k in zip(pairs, keys)], F.col(id_col).alias("_id"))
    d = d.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    d = d.groupBy(*keys).agg(F.min("_id").alias(f"{prefix}_first"),
                             F.countDistinct("_id").alias(f"{prefix}_matches"))
    r = requests.select("*", *[norm(rc, dc).alias(k) for (rc, dc), k in zip(pairs, keys)])
    out = r.join(d, keys, "left").drop(*keys)
    n = F.coalesce(F.col(f"{prefix}_matches"), F.lit(0))
    return (out.withColumn(f"{prefix}_matches", n)
            .withColumn(f"{prefix}_status", F.when(n == 0, "not_found").when(n == 1, "ok").otherwise("ambiguous"))
            .withColumn(f"{prefix}_id", F.when(n == 1, F.col(f"{prefix}_first")))
            .drop(f"{prefix}_first"))
