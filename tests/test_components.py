import random

from mallpulse.operators.components import connected_components


def test_long_chain_is_one_component_in_few_rounds(spark, scratch_dir):
    ids = list(range(400))
    random.Random(1).shuffle(ids)
    links = [*zip(ids, ids[1:]), (1000, 1001), (1001, 1000), (2000, 2000)]
    folder = f"{scratch_dir}/rounds"
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), folder).collect()}
    assert got == {**dict.fromkeys(ids, 0), 1000: 1000, 1001: 1000}
    import os
    assert len([f for f in os.listdir(folder) if f.startswith("links-")]) < 15


def test_no_links(spark, scratch_dir):
    assert connected_components(spark.createDataFrame([], "a long, b long"), f"{scratch_dir}/none").count() == 0
