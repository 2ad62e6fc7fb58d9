"""Corrections for mistyped names: the closest existing product name of every request that names none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallpulse.functions.text import name_key

MOST_EDITS = 3


def _pair_key(name: str, parts: int) -> Column:
    """A hash of two parts of a name cut as one of ``size`` characters is; NULL if one lies beyond the name's ends.

    The columns ``first`` and ``second`` number the two parts; ``first_moved`` and ``second_moved`` say how much later
    they start than in a name of that size.
    """
    def piece(part: str) -> Column:
        cut = F.floor(F.col("size") * F.col(part) / parts)
        length = F.floor(F.col("size") * (F.col(part) + 1) / parts) - cut
        start = (cut + F.col(f"{part}_moved")).cast("int")
        return F.when((start >= 0) & (start + length <= F.char_length(name)), F.substring(name, start + 1, length.cast("int")))
    # concat is NULL if one of them is
    return F.when(F.concat(piece("first"), piece("second")).isNotNull(), F.xxhash64("size", "first", "second", piece("first"), piece("second")))


def names_to_compare(unknown: DataFrame, known: DataFrame, most: int = MOST_EDITS) -> DataFrame:
    """Pairs of names that may be within ``most`` edits, and all that are: name, suggested_name; a pair may come twice.

    Known names are cut into three parts more than there may be edits, so three parts are untouched, and two of these
    both have an even number or both an odd one.  Names meet only if they share two such parts.  These never adjoin, so
    they seldom lie in one word, and a first word that thousands of names share brings few of them together.

    An edit belongs to the part that it changes or follows, or to part 0 at the front.  So only the edits of the parts
    before, between and after the two can move them, and together these are at most ``most``.
    """
    parts = most + 3
    pairs = [(i, j) for i in range(parts) for j in range(i + 2, parts, 2)]
    moves = range(-most, most + 1)
    places = [(i, j, a, b, longer) for i, j in pairs for a in moves for b in moves for longer in moves
              if abs(a) + abs(b - a) + abs(longer - b) <= most and (i > 0 or a == 0) and (j < parts - 1 or longer == b)]
    spark, columns = known.sparkSession, "first int, second int, first_moved int, second_moved int, longer int"
    whole = spark.createDataFrame([(i, j, 0, 0, 0) for i, j in pairs], columns)
    edited = spark.createDataFrame(places, columns)  # a few hundred rows, whatever the names

    def keyed(names: DataFrame, cuts: DataFrame) -> DataFrame:
        sized = names.crossJoin(F.broadcast(cuts)).withColumn("size", F.char_length("name") - F.col("longer")).where("size >= 0")
        return sized.select("name", _pair_key("name", parts).alias("key")).where("key is not null")
    pieces = keyed(known, whole).withColumnRenamed("name", "suggested_name")
    return keyed(unknown, edited).join(pieces, "key").select("name", "suggested_name")


def close_names(unknown: DataFrame, known: DataFrame, most: int = MOST_EDITS) -> DataFrame:
    """For each name of ``unknown``, the closest of ``known`` within ``most`` edits: name, suggested_name, distance.

    Both have one column, ``name``, with distinct values.  An edit inserts, deletes or replaces one character; of
    equally close names the first in code point order is taken.
    """
    near = names_to_compare(unknown, known, most).withColumn("distance", F.levenshtein("name", "suggested_name", most))
    return near.where("distance >= 0").groupBy("name").agg(F.min(F.struct("distance", "suggested_name")).alias("best")) \
        .select("name", "best.suggested_name", "best.distance")


def suggest_product_names(requests: DataFrame, product: DataFrame) -> DataFrame:
    """The closest product name within three edits for every request whose product name is unknown.

    Names are compared and returned in lower case without trailing spaces.  Both suggested_name and distance are NULL
    where no name is close enough.  Columns: request_id, suggested_name, distance.
    """
    known = product.select(name_key("product_name").alias("name")).where("name is not null").distinct()
    asked = requests.select("request_id", name_key("product_name").alias("name")).where("name is not null").join(known, "name", "left_anti")
    found = close_names(asked.select("name").distinct(), known)
    return asked.join(found, "name", "left").select("request_id", "suggested_name", "distance")
