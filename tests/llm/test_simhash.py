"""SimHash links against all pairs, fingerprints against Spark's own hash."""

import random

from pyspark.sql import functions as F

from tillroll.llm import simhash
from tillroll.llm.components import connected_components


def plain_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_counts_the_bits_of_every_shingle(spark):
    text = "The quick  brown\tfox ÀB jumps\nover the quick brown fox"
    words = text.translate(str.maketrans("TAB", "tab")).split()
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)]
    hashes = [r[0] % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s string")
              .select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64)
               if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % 2**64 == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("A b") == simhash.fingerprint("a\tB") != 0


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(120):       # chains of near values, 1 to 6 bits apart
        v = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            v ^= 1 << bit
        values.append(v)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in set(signed)], "fingerprint long")
    found = {r.node: r.component for r in
             connected_components(simhash.links(prints), "a", "b").collect()}
    want = plain_components(list(set(signed)), lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4)
    assert {n: found.get(n, n) for n in want} == want


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "x long, y long")
    assert {r.component for r in connected_components(links, "x", "y").collect()} == {0}


def test_deduplicate_keeps_one_row_of_each_group(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(4, base, "a"), (2, base.upper(), "b"), (2, base.upper(), "b"), (9, base + " end", "c"),
            (7, "something else entirely here", "d"), (None, "no id but own text", "e"),
            (None, None, "f"), (5, "", "g"), (None, base, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = simhash.deduplicate(docs).collect()
    assert sorted(r.component for r in kept) == ["b", "d", "e", "g"]
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.component_id for r in found if r.doc_id in (2, 4, 9)} == {2}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
