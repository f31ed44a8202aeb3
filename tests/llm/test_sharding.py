"""K-d tree shards: near-equal sizes, gapless slots, no row lost."""

import random
from collections import defaultdict
from zlib import crc32

from tillroll.llm import sharding


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(5)
    rows = [(i, "x" * int(rng.paretovariate(1) * 20 % 5000), rng.choice(["en", "en", "de", None]),
             "hot" if i % 3 else f"s{i % 40}", 1) for i in range(6000)]
    rows += [(None, None, None, None, 1), (7000, "é", "fr", "hot", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int")
    out = sharding.shard_documents(docs.repartition(5)).collect()
    want = sorted((r[0] or -1, len((r[1] or "").encode()) + 1, crc32((r[1] or "").encode())) for r in rows)
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in out) == want
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in out:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_splits_follow_the_widest_dimension(spark):
    rows = spark.createDataFrame([(x, y, 1) for x in range(40) for y in range(40)],
                                 "x int, y int, w int")
    out = sharding.kd_partition(rows, ["x", "y"], "w", 400).collect()
    for shard in range(4):
        xs, ys = zip(*[(r.x, r.y) for r in out if r.shard == shard])
        assert max(xs) - min(xs) <= 20 and max(ys) - min(ys) <= 20 and len(xs) >= 380


def test_odd_tables(spark):
    schema = "doc_id long, text string, lang string, source string"
    assert sharding.shard_documents(spark.createDataFrame([], schema)).count() == 0
    same = spark.createDataFrame([(1, "a", None, None)] * 20, schema)
    assert {r.shard for r in sharding.shard_documents(same).collect()} == {0}
