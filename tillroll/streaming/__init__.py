"""Structured Streaming jobs that keep the live results current.

New live rows land as Parquet files in a landing folder.  Every job here is a
checkpointed streaming query over that folder, so it can be stopped and
restarted without losing or double-counting a row:

* :func:`start_clean_live` appends clean live lines through the exactly-once
  file sink;
* :func:`start_deduplicated_live` appends them without the lines of batches that
  land again: each micro-batch is compared with the lines already in its table;
* :func:`start_daily_revenue`, :func:`start_country_revenue`,
  :func:`start_live_count` and :func:`start_live_trend` keep a small keyed
  aggregate (one row per day, per country, or one row) in the query's state
  store, in complete mode and without a watermark, so a row dated weeks
  before it landed still counts; after each micro-batch the full state is
  merged with the workbook's totals and published as a new version, which
  makes a replayed batch harmless;
* :func:`start_latest_lines` and :func:`start_daily_upsert` fold each
  micro-batch into the previous version of their table and publish a new
  version named by the batch id (see :mod:`tillroll.streaming.versions`).
"""

from tillroll.streaming.jobs import (live_stream, start_clean_live,
                                     start_country_revenue, start_daily_revenue,
                                     start_daily_upsert, start_deduplicated_live, start_latest_lines,
                                     start_live_count, start_live_trend)
from tillroll.streaming.versions import latest_version, publish_version

__all__ = ["live_stream", "start_clean_live", "start_country_revenue",
           "start_daily_revenue", "start_daily_upsert", "start_deduplicated_live", "start_latest_lines",
           "start_live_count", "start_live_trend", "latest_version",
           "publish_version"]
