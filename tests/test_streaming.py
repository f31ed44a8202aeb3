"""Streaming jobs equal the batch results, across a restart and late rows.

The live rows here are invented for the test; each list is one landed batch.
"""

import datetime as dt
import shutil
import threading

from tests.conftest import live_frame, sheet_frame, ts
from tillroll import streaming
from tillroll.operators import cleaning, revenue
from tillroll.operators.live import latest_live_lines
from tillroll.schemas import CLEAN_SCHEMA, COUNTRY_REVENUE_SCHEMA, DAILY_SCHEMA, LIVE_COUNT_SCHEMA
from tillroll.sources import read_table, write_table

SHEETS = [("1", "A", "MUG", "2", "2026-11-01 10:00:00", "2.5", "7", "UK"),
          ("2", "B", "BOX", "1", "2026-11-02 10:00:00", "4", "8", "France")]
BATCH_1 = [("LIVE-1", "A", "MUG", 1.0, ts("2026-11-02 09:00:00"), 2.0, "7.0", "UK",
            ts("2026-11-02 12:00:00")),
           ("LIVE-2", "B", "BOX", 0.0, ts("2026-11-02 09:30:00"), 2.0, "8.0", "UK",
            ts("2026-11-02 12:00:00"))]
BATCH_2 = [("LIVE-1", "A", "MUG", 3.0, ts("2026-09-01 08:00:00"), 1.5, "7.0", "France",
            ts("2026-11-03 12:00:00")),                     # two months late
           ("LIVE-2", "C", "PEN", 2.0, None, 1.0, "9.0", "UK", ts("2026-11-03 12:00:00"))]


def land(spark, rows, folder):
    live_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def batch_daily(spark):
    sheets = sheet_frame(spark, SHEETS)
    live = live_frame(spark, BATCH_1 + BATCH_2)
    return revenue.daily_revenue(cleaning.clean_transactions(sheets, live))


def test_clean_live_exactly_once_across_restart(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    land(spark, BATCH_1, landing)
    run(streaming.start_clean_live(spark, landing, out, ckpt))
    land(spark, BATCH_2, landing)
    land(spark, BATCH_1, landing)                            # a batch landing twice
    run(streaming.start_clean_live(spark, landing, out, ckpt))
    run(streaming.start_clean_live(spark, landing, out, ckpt))   # nothing new: no change
    got = read_table(spark, out, CLEAN_SCHEMA)
    want = cleaning.clean_typed(cleaning.typed_live_lines(
        live_frame(spark, BATCH_1 + BATCH_2 + BATCH_1))).select(*CLEAN_SCHEMA.fieldNames())
    assert sorted(got.collect()) == sorted(want.collect())


def test_daily_stream_equals_batch_after_restart(spark, tmp_path):
    landing, base, out, ckpt = (str(tmp_path / x) for x in ("landing", "base", "daily", "ckpt"))
    write_table(revenue.daily_revenue(cleaning.clean_transactions(
        sheet_frame(spark, SHEETS))), base)
    land(spark, BATCH_1, landing)
    run(streaming.start_daily_revenue(spark, landing, base, out, ckpt))
    land(spark, BATCH_2, landing)
    run(streaming.start_daily_revenue(spark, landing, base, out, ckpt))
    got = streaming.latest_version(spark, out, DAILY_SCHEMA)
    assert sorted(got.collect()) == sorted(batch_daily(spark).collect())
    assert {r.d for r in got.collect()} >= {dt.date(2026, 9, 1)}


def test_upsert_versions_and_replay(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "daily", "ckpt"))
    streaming.publish_version(revenue.daily_revenue(cleaning.clean_transactions(
        sheet_frame(spark, SHEETS))), table, 0)
    land(spark, BATCH_1, landing)
    land(spark, BATCH_2, landing)
    run(streaming.start_daily_upsert(spark, landing, table, ckpt, max_files_per_trigger=1))
    got = streaming.latest_version(spark, table, DAILY_SCHEMA)
    assert sorted(got.collect()) == sorted(batch_daily(spark).collect())
    # a replayed batch recomputes its version from the versions below it
    before = sorted(got.collect())
    prev = streaming.latest_version(spark, table, DAILY_SCHEMA, below=2)
    extra = revenue.daily_revenue(cleaning.clean_typed(cleaning.typed_live_lines(
        live_frame(spark, BATCH_2))))
    streaming.publish_version(revenue.add_daily(prev, extra), table, 2)
    assert sorted(streaming.latest_version(spark, table, DAILY_SCHEMA).collect()) == before


def test_counts_latest_lines_and_countries(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, BATCH_1, landing)
    land(spark, BATCH_2, landing)
    run(streaming.start_live_count(spark, landing, str(tmp_path / "count"),
                                   str(tmp_path / "c1")))
    assert streaming.latest_version(spark, str(tmp_path / "count"), LIVE_COUNT_SCHEMA).first()[0] == 4
    run(streaming.start_latest_lines(spark, landing, str(tmp_path / "latest"),
                                     str(tmp_path / "c2"), k=3, max_files_per_trigger=1))
    live = live_frame(spark, BATCH_1 + BATCH_2)
    kept = streaming.latest_version(spark, str(tmp_path / "latest"),
                                    latest_live_lines(live, 3).drop("rank").schema)
    assert sorted(latest_live_lines(kept, 3).collect()) == \
        sorted(latest_live_lines(live, 3).collect())
    base = str(tmp_path / "base_country")
    write_table(revenue.revenue_by_country(cleaning.clean_transactions(
        sheet_frame(spark, SHEETS))), base)
    run(streaming.start_country_revenue(spark, landing, base, str(tmp_path / "country"),
                                        str(tmp_path / "c3")))
    want = revenue.revenue_by_country(cleaning.clean_transactions(
        sheet_frame(spark, SHEETS), live))
    assert sorted(streaming.latest_version(spark, str(tmp_path / "country"), COUNTRY_REVENUE_SCHEMA).collect()) == \
        sorted(want.collect())


def test_versioned_table_stays_bounded(spark, tmp_path):
    import os
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "daily", "ckpt"))
    streaming.publish_version(revenue.daily_revenue(cleaning.clean_transactions(
        sheet_frame(spark, SHEETS))), table, 0)
    batches = []
    for i in range(7):                      # more micro-batches than slots
        batch = [("LIVE-1", "A", "MUG", 1.0 + i, ts(f"2026-11-0{1 + i % 3} 09:00:00"), 2.0,
                  "7.0", "UK", ts(f"2026-11-0{1 + i % 3} 12:00:00"))]
        land(spark, batch, landing)
        batches += batch
    run(streaming.start_daily_upsert(spark, landing, table, ckpt, max_files_per_trigger=1))
    assert len([d for d in os.listdir(table) if d.startswith("slot=")]) <= 4
    want = revenue.daily_revenue(cleaning.clean_transactions(
        sheet_frame(spark, SHEETS), live_frame(spark, batches)))
    got = streaming.latest_version(spark, table, DAILY_SCHEMA)
    assert sorted(got.collect()) == sorted(want.collect())


def test_new_checkpoint_adds_to_the_table(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "daily")
    streaming.publish_version(revenue.daily_revenue(cleaning.clean_transactions(
        sheet_frame(spark, SHEETS))), table, 7)
    land(spark, BATCH_1, landing)
    run(streaming.start_daily_upsert(spark, landing, table, str(tmp_path / "one")))
    land(spark, BATCH_2, str(tmp_path / "later"))
    for _ in range(2):       # the second start finds nothing new
        run(streaming.start_daily_upsert(spark, str(tmp_path / "later"), table, str(tmp_path / "two")))
        got = streaming.latest_version(spark, table, DAILY_SCHEMA)
        assert sorted(got.collect()) == sorted(batch_daily(spark).collect())


def test_readers_find_a_complete_version_while_one_is_published(spark, tmp_path):
    table, seen, errors = str(tmp_path / "counts"), [], []
    streaming.publish_version(spark.range(400).selectExpr("0L AS live_lines").repartition(4), table, 0)

    def read():
        try:
            while not seen or seen[-1][1] < 12:
                rows = streaming.latest_version(spark, table, LIVE_COUNT_SCHEMA).collect()
                seen.append((len(rows), rows[0][0], len(set(rows))))
        except Exception as error:      # the thread would swallow it
            errors.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for version in range(1, 13):
        streaming.publish_version(spark.range(400).selectExpr(f"{version}L AS live_lines").repartition(4),
                                  table, version)
    reader.join(120)
    assert not errors and {(n, kinds) for n, _, kinds in seen} == {(400, 1)}
    assert [v for _, v, _ in seen] == sorted(v for _, v, _ in seen)


def test_relanded_lines_are_added_once_across_a_restart(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    nan = float("nan")
    odd = [("LIVE-3", "A", None, 1.0, ts("2026-07-01 08:00:00"), 2.0, None, None, ts("2026-11-02 12:00:00")),
           ("LIVE-4", "A", None, nan, ts("2026-07-01 08:00:00"), 2.0, None, None, ts("2026-11-02 12:00:00"))]
    alike = [("LIVE-1", *BATCH_1[0][1:8], ts("2026-11-03 12:00:00"))]         # another sale, landed later
    for landed in (BATCH_1 + odd, BATCH_1[:1] + odd, BATCH_2 + alike + BATCH_2):
        land(spark, landed, landing)
        run(streaming.start_deduplicated_live(spark, landing, out, ckpt, max_files_per_trigger=1))
    got = read_table(spark, out, CLEAN_SCHEMA)
    want = cleaning.clean_typed(cleaning.typed_live_lines(
        live_frame(spark, BATCH_1 + odd + BATCH_2 + alike))).select(*CLEAN_SCHEMA.fieldNames())
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str) and got.count() == 4


def test_lines_that_land_months_late_are_added_once(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    late = [("LIVE-9", *BATCH_1[0][1:8], ts("2026-03-01 12:00:00"))]
    for landed in (BATCH_1, late, BATCH_2, late + BATCH_1):
        land(spark, landed, landing)
        query = streaming.start_deduplicated_live(spark, landing, out, ckpt)
        run(query)
        assert not query.lastProgress["stateOperators"]      # no lines are kept in memory
    want = cleaning.clean_typed(cleaning.typed_live_lines(
        live_frame(spark, BATCH_1 + late + BATCH_2))).select(*CLEAN_SCHEMA.fieldNames())
    assert sorted(read_table(spark, out, CLEAN_SCHEMA).collect()) == sorted(want.collect())


def test_replayed_batch_adds_only_what_is_missing(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    more = [(f"LIVE-{i}", *BATCH_1[0][1:]) for i in range(3, 9)]
    land(spark, more[:3], landing)
    run(streaming.start_deduplicated_live(spark, landing, out, str(tmp_path / "one")))
    land(spark, more, landing)
    # what a write leaves behind that was cut off before its end
    shutil.copytree(out, f"{out}/_temporary/0/task_202601010000000000000000000_0001_m_000000",
                    ignore=shutil.ignore_patterns("_*", ".*"))
    for _ in range(2):                       # without its checkpoint, all files are read again
        run(streaming.start_deduplicated_live(spark, landing, out, str(tmp_path / "two")))
    got = read_table(spark, out, CLEAN_SCHEMA)
    assert sorted(r.InvoiceNo for r in got.collect()) == [f"LIVE-{i}" for i in range(3, 9)]
