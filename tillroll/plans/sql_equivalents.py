"""The catalog's queries restated in plain SQL.

Each constant is a single SELECT over the input tables registered as views
named ``sheet_2009_2010``, ``sheet_2010_2011`` and ``live_lines``, written for
DuckDB.  They state the result directly (whole-table window functions,
``rank``/``row_number``), without the distributed techniques of the Spark
plans, which makes them an independent check of those plans in the tests.
Queries whose result is random (samples) or only has bounds (approximate
scores) have no statement here.
"""

from __future__ import annotations

# Shared common table expressions -------------------------------------------

_TYPED_SHEETS = r"""
    SELECT 'sheet' AS source, invoice AS InvoiceNo, stock_code AS StockCode,
           description AS Description,
           TRY_CAST(NULLIF(regexp_extract(quantity, '^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 1), '')
                    AS DECIMAL(12,3)) AS Quantity,
           CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_STRPTIME(invoice_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(invoice_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                THEN TRY_STRPTIME(invoice_date, '%m/%d/%Y %H:%M') END AS InvoiceDate,
           TRY_CAST(NULLIF(regexp_extract(price, '^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 1), '')
                    AS DECIMAL(14,4)) AS UnitPrice,
           NULLIF(regexp_extract(customer_id, '(?s)^\s*(.*?)(?:\.0)?\s*$', 1), '') AS CustomerID,
           country AS Country,
           invoice AS raw_invoice, stock_code AS raw_stock_code, customer_id AS raw_customer_id
    FROM (SELECT * FROM sheet_2009_2010 UNION ALL SELECT * FROM sheet_2010_2011)
"""

_TYPED_LIVE = r"""
    SELECT 'live' AS source, invoice AS InvoiceNo, stock_code AS StockCode,
           description AS Description,
           TRY_CAST(CASE WHEN isfinite(quantity) THEN quantity END AS DECIMAL(12,3)) AS Quantity,
           invoice_date AS InvoiceDate,
           TRY_CAST(CASE WHEN isfinite(price) THEN price END AS DECIMAL(14,4)) AS UnitPrice,
           NULLIF(regexp_extract(customer_id, '(?s)^\s*(.*?)(?:\.0)?\s*$', 1), '') AS CustomerID,
           country AS Country,
           invoice AS raw_invoice, stock_code AS raw_stock_code, customer_id AS raw_customer_id
    FROM live_lines
"""

_CLEAN_COLS = ("InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, "
               "CustomerID, Country, Quantity * UnitPrice AS line_total")

_VALID = "InvoiceDate IS NOT NULL AND Quantity > 0 AND UnitPrice > 0"

_WITH = f"""
WITH typed AS ({_TYPED_SHEETS} UNION ALL {_TYPED_LIVE}),
clean AS (SELECT source, {_CLEAN_COLS} FROM typed WHERE {_VALID}),
daily AS (SELECT CAST(InvoiceDate AS DATE) AS d, SUM(line_total) AS revenue
          FROM clean GROUP BY 1),
cust AS (SELECT * FROM clean WHERE source = 'sheet' AND CustomerID IS NOT NULL),
activity AS (SELECT CustomerID, MAX(InvoiceDate) AS last_purchase,
                    COUNT(DISTINCT InvoiceNo) AS Frequency, SUM(line_total) AS Monetary
             FROM cust GROUP BY 1),
metrics AS (SELECT CustomerID,
                   date_diff('microsecond', last_purchase,
                             (SELECT MAX(last_purchase) FROM activity) + INTERVAL 1 DAY)
                       // 86400000000 AS Recency,
                   Frequency, Monetary FROM activity),
ranked AS (SELECT *, COUNT(*) OVER () AS n,
                  RANK() OVER (ORDER BY Recency) AS rr,
                  ROW_NUMBER() OVER (ORDER BY Frequency, CustomerID) AS fr,
                  ROW_NUMBER() OVER (ORDER BY Monetary, CustomerID) AS mr
           FROM metrics),
scored AS (SELECT CustomerID, Recency, Frequency, Monetary,
                  CAST(6 - CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, CEIL(5.0 * (rr - 1) / (n - 1))) END AS INTEGER) AS R_score,
                  CAST(CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, CEIL(5.0 * (fr - 1) / (n - 1))) END AS INTEGER) AS F_score,
                  CAST(CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, CEIL(5.0 * (mr - 1) / (n - 1))) END AS INTEGER) AS M_score
           FROM ranked),
rfm AS (SELECT *, CAST(R_score AS VARCHAR) || CAST(F_score AS VARCHAR) || CAST(M_score AS VARCHAR) AS RFM_score,
               CASE WHEN R_score >= 4 AND F_score >= 4 AND M_score >= 4 THEN 'Champions'
                    WHEN R_score >= 3 AND F_score >= 3 AND M_score >= 3 THEN 'Loyal'
                    WHEN R_score >= 4 AND F_score <= 2 THEN 'New Customers'
                    WHEN R_score <= 2 AND F_score >= 3 AND M_score >= 3 THEN 'At Risk'
                    WHEN M_score >= 4 AND F_score <= 2 THEN 'Big Spenders'
                    ELSE 'Others' END AS Segment
        FROM scored)
"""

_CLEAN_OUT = ("InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, "
              "CustomerID, Country, line_total")


def _trend(source: str, need: int) -> str:
    return f"""
    SELECT d, revenue,
           CASE WHEN COUNT(*) OVER w >= {need}
                THEN CAST(SUM(revenue) OVER w AS DOUBLE) / COUNT(*) OVER w END AS "7d_avg"
    FROM {source}
    WINDOW w AS (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


# Ingest and cleaning --------------------------------------------------------

UNION_SHEETS_SQL = """
SELECT *, 0 AS sheet FROM sheet_2009_2010 UNION ALL SELECT *, 1 AS sheet FROM sheet_2010_2011
"""

LIVE_AS_RAW_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM live_lines
"""

TYPED_LINES_SQL = _WITH + """
SELECT source, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
       CustomerID, Country FROM typed
"""

CLEAN_TRANSACTIONS_SQL = _WITH + f"SELECT {_CLEAN_OUT} FROM clean"

CLEAN_WITHOUT_LIVE_SQL = _WITH + f"SELECT {_CLEAN_OUT} FROM clean WHERE source = 'sheet'"

CLEAN_TRANSACTIONS_BY_MONTH_SQL = _WITH + f"""
SELECT {_CLEAN_OUT}, strftime(InvoiceDate, '%Y-%m') AS month FROM clean
"""

CUSTOMER_TRANSACTIONS_SQL = _WITH + f"SELECT {_CLEAN_OUT} FROM cust"

INGEST_AUDIT_SQL = _WITH + """
SELECT MAX(InvoiceDate) AS max_invoice_date,
       COUNT(*) FILTER (WHERE year(InvoiceDate) >= 2020) AS rows_since_2020 FROM typed
"""

REJECT_REASON = f"""
CASE WHEN InvoiceDate IS NULL THEN 'bad_date'
     WHEN Quantity IS NULL THEN 'bad_quantity'
     WHEN UnitPrice IS NULL THEN 'bad_price'
     WHEN Quantity <= 0 THEN 'nonpositive_quantity'
     WHEN UnitPrice <= 0 THEN 'nonpositive_price' END"""

REJECT_REPORT_SQL = _WITH + f"""
SELECT source, reason, COUNT(*) AS lines
FROM (SELECT source, {REJECT_REASON} AS reason FROM typed) WHERE reason IS NOT NULL
GROUP BY 1, 2
"""

QUARANTINE_BAD_LINES_SQL = _WITH + f"""
SELECT source, reason, raw_invoice AS invoice, raw_stock_code AS stock_code,
       raw_customer_id AS customer_id
FROM (SELECT *, {REJECT_REASON} AS reason FROM typed) WHERE reason IS NOT NULL
"""

# Revenue --------------------------------------------------------------------

DAILY_REVENUE_SQL = _WITH + "SELECT d, revenue FROM daily"

LIVE_DAILY_REVENUE_SQL = _WITH + """
SELECT CAST(InvoiceDate AS DATE) AS d, SUM(line_total) AS revenue
FROM clean WHERE source = 'live' GROUP BY 1
"""

DAILY_REVENUE_BY_SOURCE_SQL = _WITH + """
SELECT CAST(InvoiceDate AS DATE) AS d, source, SUM(line_total) AS revenue
FROM clean GROUP BY 1, 2
"""

REFRESH_TABLES_SQL = _WITH + """
SELECT 'transactions_clean' AS "table", (SELECT COUNT(*) FROM clean) AS rows
UNION ALL SELECT 'daily_revenue', (SELECT COUNT(*) FROM daily)
UNION ALL SELECT 'rfm_segments', (SELECT COUNT(*) FROM rfm)
"""

LAST_DAYS_SQL = _WITH + "SELECT d, revenue FROM daily ORDER BY d DESC LIMIT 10"

REVENUE_BY_COUNTRY_SQL = _WITH + """
SELECT Country, SUM(line_total) AS revenue FROM clean WHERE Country IS NOT NULL GROUP BY 1
"""

DAILY_REVENUE_BY_COUNTRY_SQL = _WITH + """
SELECT CAST(InvoiceDate AS DATE) AS d, Country, SUM(line_total) AS revenue
FROM clean WHERE Country IS NOT NULL GROUP BY 1, 2
"""

COUNTRY_LIST_SQL = _WITH + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY Country) AS INTEGER) AS position, Country
FROM (SELECT DISTINCT Country FROM clean WHERE Country IS NOT NULL)
"""

DATE_BOUNDS_SQL = _WITH + "SELECT MIN(d) AS first_day, MAX(d) AS last_day FROM daily"

PEAK_DAY_SQL = _WITH + """
SELECT (SELECT d FROM daily ORDER BY revenue DESC, d LIMIT 1) AS peak_day,
       (SELECT revenue FROM daily ORDER BY revenue DESC, d LIMIT 1) AS revenue
"""

HISTORICAL_TREND_SQL = _WITH + _trend(
    "(SELECT * FROM daily WHERE d < DATE '2012-01-01')", 7)

LIVE_TREND_SQL = _WITH + _trend(
    "(SELECT * FROM daily WHERE d >= (SELECT MAX(d) FROM daily) - INTERVAL 14 DAY)", 1)

RECENT_DAILY_WINDOW_SQL = _WITH + """
, rng AS (SELECT * FROM daily WHERE d BETWEEN DATE '2009-12-01' AND DATE '2011-12-31')
SELECT d, revenue FROM rng WHERE d >= (SELECT MAX(d) FROM rng) - INTERVAL 90 DAY
"""

TOP_COUNTRIES_SQL = _WITH + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, Country) AS INTEGER) AS rank, Country, revenue
FROM (SELECT Country, SUM(line_total) AS revenue FROM clean
      WHERE Country IS NOT NULL GROUP BY 1)
ORDER BY revenue DESC, Country LIMIT 5
"""

TOP_COUNTRIES_ONE_COUNTRY_SQL = _WITH + """
SELECT Country, SUM(line_total) AS revenue FROM clean
WHERE Country = 'Germany' AND CAST(InvoiceDate AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2010-12-31'
GROUP BY 1
"""

LINES_FOR_COUNTRY_AND_RANGE_SQL = _WITH + f"""
SELECT {_CLEAN_OUT} FROM clean
WHERE Country = 'France' AND CAST(InvoiceDate AS DATE) BETWEEN DATE '2011-11-01' AND DATE '2011-11-30'
"""


def _kpis(start: str | None, end: str | None, country: str | None,
          recent: int | None) -> str:
    line_cond = ["TRUE"]
    day_cond = "TRUE"
    if start is not None:
        line_cond.append(f"CAST(InvoiceDate AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'")
        day_cond = f"d BETWEEN DATE '{start}' AND DATE '{end}'"
    if country is not None:
        line_cond.append(f"Country = '{country}'")
    recent_cond = ("TRUE" if recent is None else
                   f"d >= (SELECT MAX(d) FROM rng) - INTERVAL {recent} DAY")
    return _WITH + f"""
, rng AS (SELECT * FROM daily WHERE {day_cond}),
days AS (SELECT * FROM rng WHERE {recent_cond})
SELECT COALESCE((SELECT SUM(line_total) FROM clean WHERE {' AND '.join(line_cond)}), 0) AS total_revenue,
       COALESCE((SELECT CAST(SUM(revenue) AS DOUBLE) / COUNT(*) FROM days), 0) AS avg_daily_revenue,
       (SELECT d FROM days ORDER BY revenue DESC, d LIMIT 1) AS peak_day,
       (SELECT COUNT(*) FROM days) AS days
"""


REVENUE_KPIS_SQL = _kpis("2010-06-01", "2011-09-30", "United Kingdom", 90)

REVENUE_KPIS_FULL_HISTORY_SQL = _kpis(None, None, None, None)

REVENUE_KPIS_ALL_COUNTRIES_SQL = _WITH + """
SELECT c.Country, COALESCE(SUM(l.line_total), 0) AS total_revenue
FROM (SELECT DISTINCT Country FROM clean WHERE Country IS NOT NULL) c
LEFT JOIN (SELECT * FROM clean
           WHERE CAST(InvoiceDate AS DATE) BETWEEN DATE '2011-01-01' AND DATE '2011-12-31') l
  ON l.Country = c.Country
GROUP BY 1
"""

# RFM ------------------------------------------------------------------------

ANALYSIS_DATE_SQL = _WITH + """
SELECT MAX(InvoiceDate) + INTERVAL 1 DAY AS analysis_date FROM cust
"""

RFM_METRICS_SQL = _WITH + "SELECT CustomerID, Recency, Frequency, Monetary FROM metrics"

RECENCY_SCORES_SQL = _WITH + "SELECT CustomerID, Recency, R_score FROM scored"

FREQUENCY_SCORES_SQL = _WITH + "SELECT CustomerID, Frequency, F_score FROM scored"

MONETARY_SCORES_SQL = _WITH + "SELECT CustomerID, Monetary, M_score FROM scored"

MONETARY_RANK_SQL = _WITH + "SELECT CustomerID, Monetary, mr AS position FROM ranked"

RFM_SEGMENTS_SQL = _WITH + """
SELECT CustomerID, Recency, Frequency, Monetary, R_score, F_score, M_score, RFM_score, Segment
FROM rfm
"""

SEGMENT_COUNTS_SQL = _WITH + "SELECT Segment, COUNT(*) AS Customers FROM rfm GROUP BY 1"

TOP_CUSTOMERS_SQL = _WITH + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY Monetary DESC, CustomerID) AS INTEGER) AS rank,
       CustomerID, Recency, Frequency, Monetary, Segment
FROM rfm ORDER BY Monetary DESC, CustomerID LIMIT 20
"""

RFM_PREVIEW_SQL = _WITH + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY Monetary DESC, CustomerID) AS INTEGER) AS rank,
       CustomerID, Recency, Frequency, Monetary, R_score, F_score, M_score, RFM_score, Segment
FROM rfm ORDER BY Monetary DESC, CustomerID LIMIT 5
"""

SEGMENT_REVENUE_SQL = _WITH + """
SELECT Segment, COUNT(*) AS customers, SUM(Monetary) AS monetary,
       CAST(SUM(Monetary) AS DOUBLE) / CAST((SELECT SUM(Monetary) FROM rfm) AS DOUBLE) AS share
FROM rfm GROUP BY 1
"""

RFM_SCORE_COUNTS_SQL = _WITH + """
SELECT RFM_score, Segment, COUNT(*) AS customers FROM rfm GROUP BY 1, 2
"""

# Live feed ------------------------------------------------------------------

LIVE_COUNT_SQL = "SELECT COUNT(*) AS live_lines FROM live_lines"

LATEST_LIVE_LINES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY invoice_date DESC NULLS LAST, invoice NULLS LAST,
            stock_code NULLS LAST, quantity NULLS LAST, price NULLS LAST, country NULLS LAST)
            AS INTEGER) AS rank,
       invoice, invoice_date, stock_code, quantity, price, country
FROM live_lines
ORDER BY invoice_date DESC NULLS LAST, invoice NULLS LAST, stock_code NULLS LAST,
         quantity NULLS LAST, price NULLS LAST, country NULLS LAST
LIMIT 20
"""

CLEAN_LIVE_LINES_SQL = _WITH + f"SELECT {_CLEAN_OUT} FROM clean WHERE source = 'live'"

# Customers and products -------------------------------------------------------

CUSTOMER_FIRST_PURCHASE_SQL = _WITH + """
SELECT CustomerID, MIN(InvoiceDate) AS first_purchase, MAX(InvoiceDate) AS latest_purchase
FROM cust GROUP BY 1
"""

COHORT_RETENTION_SQL = _WITH + """,
months AS (
  SELECT CustomerID, DATE_TRUNC('month', InvoiceDate) AS bought, line_total,
         DATE_TRUNC('month', MIN(InvoiceDate) OVER (PARTITION BY CustomerID)) AS cohort
  FROM cust),
sizes AS (SELECT cohort, COUNT(DISTINCT CustomerID) AS cohort_size FROM months GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort, CAST(DATE_DIFF('month', cohort, bought) AS INTEGER) AS months_later,
       cohort_size, COUNT(DISTINCT CustomerID) AS customers,
       COUNT(DISTINCT CustomerID) / cohort_size AS retention, SUM(line_total) AS revenue
FROM months JOIN sizes USING (cohort) GROUP BY 1, 2, 3
"""

ORDERED_TABLES_SQL = _WITH + """
SELECT 'daily_revenue' AS "table", ROW_NUMBER() OVER (ORDER BY d) AS position,
       STRFTIME(d, '%Y-%m-%d') AS id, revenue AS amount FROM daily
UNION ALL
SELECT 'rfm_segments', ROW_NUMBER() OVER (ORDER BY Monetary DESC, CustomerID), CustomerID, Monetary
FROM rfm
"""

BOUGHT_TOGETHER_SQL = _WITH + """,
b AS (SELECT DISTINCT InvoiceNo, StockCode FROM clean WHERE source = 'sheet'),
n AS (SELECT COUNT(DISTINCT InvoiceNo) AS n FROM b),
c AS (SELECT StockCode, COUNT(*) AS k FROM b GROUP BY 1),
p AS (SELECT x.StockCode AS item, y.StockCode AS other_item, COUNT(*) AS baskets
      FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode <> y.StockCode GROUP BY 1, 2)
SELECT item, other_item, baskets, baskets / i.k AS confidence, baskets * n / (i.k * o.k) AS lift
FROM p JOIN c i ON item = i.StockCode JOIN c o ON other_item = o.StockCode, n
WHERE 100 * baskets >= n
"""

REPAIR_RELANDED_BATCHES_SQL = _WITH.replace("FROM live_lines", "FROM (SELECT DISTINCT * FROM live_lines)") + f""",
stored AS (SELECT CAST(InvoiceDate AS DATE) AS d, SUM(Quantity * UnitPrice) AS total
           FROM ({_TYPED_SHEETS} UNION ALL {_TYPED_LIVE}) WHERE {_VALID} GROUP BY 1)
SELECT d, revenue, total - revenue AS overstated FROM stored JOIN daily USING (d)
"""

DEDUPLICATED_LIVE_SQL = _WITH.replace(
    "FROM live_lines", "FROM (SELECT DISTINCT * FROM live_lines)") + f"SELECT {_CLEAN_OUT} FROM clean WHERE source = 'live'"

SEGMENT_MIGRATION_SQL = f"""
SELECT CustomerID, o.Segment AS old_segment, n.Segment AS new_segment
FROM ({_WITH.replace(" UNION ALL SELECT * FROM sheet_2010_2011", "")} SELECT * FROM rfm) o
JOIN ({_WITH} SELECT * FROM rfm) n USING (CustomerID) WHERE o.Segment <> n.Segment
"""

DASHBOARD_REQUEST_SQL = _WITH + f""",
view AS (SELECT * FROM daily WHERE d >= DATE '2011-06-01' AND d >= (SELECT MAX(d) FROM daily) - 90),
german AS (SELECT SUM(line_total) AS revenue FROM clean
           WHERE Country = 'Germany' AND InvoiceDate >= TIMESTAMP '2011-06-01'),
past AS ({_trend("(SELECT * FROM daily WHERE d < DATE '2012-01-01')", 7)}),
recent AS ({_trend("(SELECT * FROM daily WHERE d >= (SELECT MAX(d) FROM daily) - 14)", 1)})
SELECT 'total_revenue' AS panel, 1 AS position, NULL AS label,
       CAST(COALESCE(revenue, 0) AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS average FROM german
UNION ALL SELECT 'countries', 1, 'Germany', revenue, NULL FROM german WHERE revenue IS NOT NULL
UNION ALL SELECT 'avg_daily_revenue', 1, NULL, COALESCE(CAST(SUM(revenue) AS DOUBLE) / COUNT(*), 0), NULL FROM view
UNION ALL SELECT 'peak_day', 1, strftime(arg_min(d, (-revenue, d)), '%Y-%m-%d'), MAX(revenue), NULL FROM view
UNION ALL SELECT 'historical_trend', ROW_NUMBER() OVER (ORDER BY d), strftime(d, '%Y-%m-%d'), revenue, "7d_avg" FROM past
UNION ALL SELECT 'live_trend', ROW_NUMBER() OVER (ORDER BY d), strftime(d, '%Y-%m-%d'), revenue, "7d_avg" FROM recent
UNION ALL SELECT 'segment_counts', ROW_NUMBER() OVER (ORDER BY n DESC, Segment), Segment, n, NULL
          FROM (SELECT Segment, COUNT(*) AS n FROM rfm GROUP BY 1)
UNION ALL SELECT 'top_customers', rank, CustomerID, Monetary, NULL
          FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY Monetary DESC, CustomerID) AS rank FROM rfm) WHERE rank <= 20
UNION ALL SELECT 'live_count', 1, NULL, COUNT(*), NULL FROM live_lines
UNION ALL SELECT 'latest_live_lines', rank, invoice, price, NULL FROM ({LATEST_LIVE_LINES_SQL})
"""

INCREMENTAL_REFRESH_SQL = _WITH + f"""
SELECT d, revenue, COALESCE(added, 0) AS added FROM daily LEFT JOIN (
    SELECT CAST(InvoiceDate AS DATE) AS d, SUM(Quantity * UnitPrice) AS added
    FROM ({_TYPED_LIVE} WHERE landed_at >= TIMESTAMP '2026-12-01') WHERE {_VALID} GROUP BY 1) USING (d)
"""

RETURNS_WITH_SALE_SQL = _WITH + """,
sold AS (SELECT CustomerID, StockCode, InvoiceDate AS sold_at, MIN(InvoiceNo) AS sale_invoice
         FROM cust GROUP BY 1, 2, 3),
back AS (SELECT * FROM typed WHERE source = 'sheet' AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
                                   AND Quantity < 0 AND UnitPrice > 0)
SELECT InvoiceNo, b.StockCode, b.CustomerID, InvoiceDate, -Quantity AS units_returned, sale_invoice, sold_at,
       date_diff('microsecond', sold_at, InvoiceDate) // 86400000000 AS days_kept
FROM back b ASOF LEFT JOIN sold s
  ON b.CustomerID = s.CustomerID AND b.StockCode = s.StockCode AND b.InvoiceDate >= s.sold_at
"""

ACTIVE_CUSTOMERS_SQL = _WITH + """,
seen AS (SELECT DISTINCT CAST(InvoiceDate AS DATE) AS day, CustomerID FROM clean WHERE CustomerID IS NOT NULL)
SELECT d, COUNT(DISTINCT CustomerID) AS customers
FROM daily LEFT JOIN seen ON day BETWEEN d - 90 AND d GROUP BY 1
"""

RFM_HISTORY_SQL = _WITH + """,
months AS (SELECT DISTINCT date_trunc('month', InvoiceDate)::DATE AS month FROM cust),
held AS (SELECT month, cust.* FROM months JOIN cust ON InvoiceDate < month + INTERVAL 1 MONTH),
ends AS (SELECT month, MAX(InvoiceDate) + INTERVAL 1 DAY AS anchor FROM held GROUP BY 1)
SELECT month, CustomerID, date_diff('microsecond', MAX(InvoiceDate), ANY_VALUE(anchor)) // 86400000000 AS Recency,
       COUNT(DISTINCT InvoiceNo) AS Frequency, SUM(line_total) AS Monetary
FROM held JOIN ends USING (month) GROUP BY 1, 2
"""

_CELLS = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"

WORKBOOK_WITHOUT_OVERLAP_SQL = f"""
SELECT {_CELLS} FROM (
    SELECT *, UNNEST(range(GREATEST(m, n))) FROM (
        SELECT {_CELLS}, COUNT(*) FILTER (WHERE s = 1) AS m, COUNT(*) FILTER (WHERE s = 2) AS n
        FROM (SELECT *, 1 AS s FROM sheet_2009_2010 UNION ALL SELECT *, 2 FROM sheet_2010_2011)
        GROUP BY {_CELLS}))
"""
