"""Stored tables brought up to date equal those built anew.

All lines are made up for the tests.
"""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import live_frame, sheet_frame, ts
from tillroll.operators.baskets import bought_together
from tillroll.plans import jobs, upkeep
from tillroll.schemas import CLEAN_SCHEMA, DAILY_SCHEMA
from tillroll.sources import RetailSource, read_live, read_table

SHEET = [("1", "A", "MUG", "2", "2026-11-01 10:00:00", "2.5", "7", "UK"),
         ("2", "B", "BOX", "1", "2026-11-02 10:00:00", "4", "8", "France")]


def batch(day, *lines):
    """Lines (quantity, sale day, price) that landed on a day of November."""
    return [(f"LIVE-{i}", "A", None, q, sold and ts(f"2026-{sold} 09:00:00"), p, "7.0", "UK",
             ts(f"2026-11-{day:02} 12:00:00")) for i, (q, sold, p) in enumerate(lines, 1)]


def store(spark, tmp_path):
    sheet_frame(spark, SHEET).write.parquet(str(tmp_path / "sheet"))
    return RetailSource((str(tmp_path / "sheet"),), str(tmp_path / "live")), str(tmp_path / "tables")


def land(spark, src, rows):
    live_frame(spark, rows).coalesce(1).write.mode("append").parquet(src.live)


def rows(df):
    return sorted(df.collect(), key=str)


def assert_current(spark, src, out):
    assert rows(jobs.read_clean(spark, out)) == rows(jobs.clean_lines(spark, src).select(CLEAN_SCHEMA.names))
    assert rows(read_table(spark, f"{out}/daily_revenue", DAILY_SCHEMA)) == rows(jobs.daily_from(spark, src))


def test_loads_equal_a_rebuild_and_leave_old_files_unread(spark, tmp_path):
    src, out = store(spark, tmp_path)
    land(spark, src, batch(3, (1.0, "11-02", 2.0), (0.0, "11-02", 2.0)))
    upkeep.rebuild(spark, src, out)
    assert_current(spark, src, out)
    assert upkeep.load_new_lines(spark, src, out) is None
    first = [f for f in os.listdir(src.live) if f.endswith(".parquet")]
    land(spark, src, batch(4, (3.0, "09-01", 1.5), (1.0, None, 1.0), (1.0, "11-01", 1.0)))   # two months late
    kept = {name: (tmp_path / "live" / name).read_bytes() for name in first}
    for name in first:                      # files that were read before can't be read any more
        (tmp_path / "live" / f".{name}.crc").unlink(missing_ok=True)
        (tmp_path / "live" / name).write_bytes(b"not Parquet")
    load = upkeep.load_new_lines(spark, src, out)
    for name, content in kept.items():
        (tmp_path / "live" / name).write_bytes(content)
    assert_current(spark, src, out)
    added = {str(r.d): float(r.added) for r in upkeep.daily_with_added(spark, out, load).collect()}
    assert added == {"2026-09-01": 4.5, "2026-11-01": 1.0, "2026-11-02": 0.0}


def test_a_repeated_load_counts_once(spark, tmp_path, monkeypatch):
    src, out = store(spark, tmp_path)
    upkeep.rebuild(spark, src, out)                         # no live table yet
    land(spark, src, batch(3, (1.0, "11-02", 2.0)))
    write, calls = upkeep._write_load, []

    def failing(df, path, *partition_by):
        calls.append(path)
        if len(calls) == 3:
            raise RuntimeError("lost before the files were noted")
        write(df, path, *partition_by)

    monkeypatch.setattr(upkeep, "_write_load", failing)
    try:
        upkeep.load_new_lines(spark, src, out)
    except RuntimeError:
        pass
    assert len(calls) == 3
    land(spark, src, batch(4, (5.0, "11-04", 2.0)))
    assert upkeep.load_new_lines(spark, src, out) == 1
    assert_current(spark, src, out)


def test_repair_counts_each_line_once_and_can_be_repeated(spark, tmp_path):
    src, out = store(spark, tmp_path)
    nan = float("nan")
    once = batch(3, (1.0, "11-02", 2.0), (nan, "11-02", 2.0), (2.0, None, 1.0)) + batch(4, (1.0, "11-02", 2.0))
    for landed in (once, once[:3], once[:1]):
        land(spark, src, landed)
    jobs.convert(spark, src, out)
    got = {str(r.d): (float(r.revenue), float(r.overstated))
           for r in upkeep.repair_relanded(spark, src, out, f"{out}/repaired").collect()}
    assert got == {"2026-11-01": (5.0, 0.0), "2026-11-02": (8.0, 4.0)}
    repaired = src.with_live(f"{out}/repaired/live_lines")
    assert read_live(spark, repaired.live).count() == 4
    again = upkeep.repair_relanded(spark, repaired, f"{out}/repaired", f"{out}/again").collect()
    assert {str(r.d): (float(r.revenue), float(r.overstated)) for r in again} == {
        d: (revenue, 0.0) for d, (revenue, _) in got.items()}


def test_snapshots_stay_until_they_are_compared(spark, tmp_path):
    people = [(str(i), "A", "MUG", str(1 + i), f"2026-10-{1 + i:02} 10:00:00", "1", str(i), "UK") for i in range(20)]
    more = [(f"9{i}", "A", "MUG", "90", "2026-11-20 10:00:00", "9", "3", "UK") for i in range(9)]
    for name, part in (("old", people), ("new", more)):
        sheet_frame(spark, part).write.parquet(str(tmp_path / name))
    old, both = str(tmp_path / "old"), (str(tmp_path / "old"), str(tmp_path / "new"))
    before = upkeep.snapshot_segments(spark, RetailSource((old,), None), str(tmp_path), "old")
    after = upkeep.snapshot_segments(spark, RetailSource(both, None), str(tmp_path), "new")
    was, now = ({r.CustomerID: r.Segment for r in df.collect()} for df in (before, after))
    got = {r.CustomerID: (r.old_segment, r.new_segment)
           for r in upkeep.compare_snapshots(spark, str(tmp_path), "old", "new").collect()}
    assert got == {c: (was[c], now[c]) for c in was if was[c] != now[c]} and "3" in got


def test_pairs_equal_a_plain_count_with_a_huge_basket(spark):
    rng = random.Random(4)
    baskets = {i: {f"p{int(rng.paretovariate(0.8))}" for _ in range(rng.randint(1, 9))} for i in range(300)}
    baskets["huge"] = {f"p{i}" for i in range(5000)}
    lines = [(str(i), p) for i, b in baskets.items() for p in b for _ in range(2)]
    got = {(r.item, r.other_item): (r.baskets, r.confidence, r.lift) for r in bought_together(
        spark.createDataFrame(lines, "InvoiceNo string, StockCode string"), 2).collect()}
    holds = lambda *items: sum(set(items) <= b for b in baskets.values())
    often = [p for p in baskets["huge"] if 100 * holds(p) >= 2 * len(baskets)]
    want = {(a, b): holds(a, b) for a in often for b in often if a != b and 100 * holds(a, b) >= 2 * len(baskets)}
    assert {pair: row[0] for pair, row in got.items()} == want and len(want) > 10
    for (a, b), (n, confidence, lift) in got.items():
        assert confidence == n / holds(a) and got[b, a][2] == lift
        assert abs(lift - confidence / (holds(b) / len(baskets))) < 1e-9


def test_months_are_written_by_as_many_tasks_as_their_size_needs(spark, tmp_path):
    sheet = sheet_frame(spark, SHEET).withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(40_000)))).drop("i")
    sheet.withColumn("invoice", F.sha2(F.rand(1).cast("string"), 256)).write.parquet(str(tmp_path / "big"))
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = []
    for size in ("64m", "1m"):
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
        jobs.write_clean_by_month(spark, RetailSource((str(tmp_path / "big"),), None), str(tmp_path / size))
        files.append(len(list((tmp_path / size).glob("month=*/*.parquet"))))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert files[0] == 1 < files[1]


def test_clustered_lines_are_found_in_few_row_groups(spark, tmp_path):
    rng = random.Random(6)
    countries = ["UK"] * 60 + ["France", "Germany", "Spain", "Eire", None, "Österreich"] * 6
    lines = [(str(i), "A", "MUG", "2", f"2011-{1 + i % 12:02}-{1 + rng.randrange(28):02} 10:00:00", "1", None,
              rng.choice(countries)) for i in range(30_000)]
    sheet_frame(spark, lines).write.parquet(str(tmp_path / "sheet"))
    options = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    old = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)                       # small ranges, as a large table has
    src = RetailSource((str(tmp_path / "sheet"),), None)
    stored = jobs.write_clean_clustered(spark, src, str(tmp_path / "clustered"))
    for name, value in old.items():
        spark.conf.set(name, value)
    assert rows(stored) == rows(jobs.clean_lines(spark, src))
    hit, groups = 0, 0
    for file in (tmp_path / "clustered").glob("*.parquet"):
        meta = pq.read_metadata(file)
        at = {meta.schema.column(i).name: i for i in range(meta.num_columns)}
        for g in range(meta.num_row_groups):
            day, country = (meta.row_group(g).column(at[c]).statistics for c in ("InvoiceDate", "Country"))
            groups += 1
            hit += (country.has_min_max and country.min <= "France" <= country.max
                    and day.min < ts("2011-12-01 00:00:00") and day.max >= ts("2011-11-01 00:00:00"))
    assert groups > 30 and 0 < hit <= groups / 8
