from pyspark.sql import functions as F

from mallpulse.operators.keys import assign_keys
from mallpulse.operators.resolve import resolve_key


def test_ids_are_dense_and_independent_of_partitioning(spark):
    ids = [5, 3, 900, 17, 2, 44, 1000, 8] * 1 + list(range(2000, 2500, 7))
    df = spark.createDataFrame([(i,) for i in ids], "request_id bigint")
    results = []
    for parts in (1, 3, 8):
        out = assign_keys(df.repartition(parts), "request_id", 100, "new_id", num_partitions=parts + 2)
        results.append(sorted((r.request_id, r.new_id) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    want = [(rid, 100 + k) for k, rid in enumerate(sorted(ids), start=1)]
    assert results[0] == want


def test_resolve_marks_missing_and_ambiguous(spark):
    dim = spark.createDataFrame([(1, "Clothing"), (2, "clothing "), (3, "Shoes"), (4, None)], "id bigint, name string")
    req = spark.createDataFrame([(10, "CLOTHING"), (11, "shoes  "), (12, "Hats"), (13, None), (14, " Shoes")],
                                "request_id bigint, want string")
    out = resolve_key(req, dim, [("want", "name")], "id", "t", normalise={"name"})
    got = {r.request_id: (r.t_status, r.t_id, r.t_matches) for r in out.collect()}
    assert got[10] == ("ambiguous", None, 2)
    assert got[11] == ("ok", 3, 1)
    assert got[12] == ("not_found", None, 0)
    assert got[13] == ("not_found", None, 0)  # NULL never matches
    assert got[14] == ("not_found", None, 0)  # leading spaces count
    assert out.count() == req.count()


def test_resolve_on_two_columns(spark):
    dim = spark.createDataFrame([(1, "Mug", 5), (2, "mug", 6), (3, "Mug ", 5)], "id bigint, name string, c int")
    req = spark.createDataFrame([(1, "MUG", 5), (2, "mug", 6), (3, "mug", None)], "request_id bigint, n string, c int")
    out = resolve_key(req, dim, [("n", "name"), ("c", "c")], "id", "p", normalise={"name"})
    got = {r.request_id: r.p_status for r in out.collect()}
    assert got == {1: "ambiguous", 2: "ok", 3: "not_found"}
    assert out.where(F.col("p_id").isNotNull()).count() == 1


def test_written_ids_are_rank_after_the_largest(spark, scratch_dir):
    n = 300_000
    rows = spark.range(0, n, 1, 7).select((F.col("id") * 7919 % n * 3).alias("request_id"), F.col("id").cast("string").alias("note"),
                                          F.rand(3).alias("weight")).repartition(6, "note")
    assign_keys(rows, "request_id", 50, "new_id", num_partitions=4).write.parquet(f"{scratch_dir}/ids")
    got = spark.read.parquet(f"{scratch_dir}/ids")
    assert got.count() == n
    assert got.where(F.col("new_id") != F.col("request_id") / 3 + 51).count() == 0
