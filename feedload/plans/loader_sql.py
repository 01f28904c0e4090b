"""DuckDB statements of what the loading jobs in ``jobs`` insert or report.

Each constant states, over views named after the four tables, the rows the
job of the same name returns, including the refusals: when the audit would
refuse the run, the statement returns nothing.  The tests compare the jobs
with them.  The run parameters are those of ``jobs``: files 2022-01 through
2026-12, data dates through 2026-12-31.
"""

from __future__ import annotations

_MONTHS = """months AS (
  SELECT strftime(CAST(d AS DATE), '%Y-%m') AS year_month
  FROM generate_series(DATE '2022-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(d)),
bad_status AS (
  SELECT 1 FROM months LEFT JOIN feed_manifest m USING (year_month)
  WHERE m.http_status IS NULL OR m.http_status NOT IN (200, 404)),
found AS (
  SELECT year_month FROM months JOIN feed_manifest m USING (year_month) WHERE m.http_status = 200)"""

_STORED = """NOT EXISTS (
    SELECT 1 FROM price_facts s WHERE s.date = f.date
      AND s.premise_code = CAST(f.premise_code AS VARCHAR) AND s.item_code = CAST(f.item_code AS VARCHAR))"""

_CONFORMED = """date, CAST(premise_code AS VARCHAR) AS premise_code, CAST(item_code AS VARCHAR) AS item_code,
  CASE WHEN isnan(price) THEN NULL ELSE CAST(round(price, 2) AS DECIMAL(10, 2)) END AS price"""

_BAD_PRICE = "(price IS NOT NULL AND NOT isnan(price) AND abs(round(price, 2)) >= 100000000)"


def _bulk_ctes(stored: bool, keyed: bool, lo: str | None = None, hi: str | None = None) -> str:
    date_range = f" AND date BETWEEN DATE '{lo}' AND DATE '{hi}'" if lo else ""
    null_dates = "" if lo else "UNION ALL SELECT 1 FROM files WHERE date IS NULL\n  "
    fresh = f"SELECT * FROM files f WHERE {_STORED}" if stored else "SELECT * FROM files"
    if keyed:
        insert = "SELECT * FROM chosen"
        refusals = (
            "UNION ALL SELECT 1 FROM fresh WHERE date IS NULL OR premise_code IS NULL OR item_code IS NULL\n  "
            "UNION ALL SELECT 1 FROM (SELECT date, premise_code, item_code FROM chosen GROUP BY ALL HAVING COUNT(*) > 1)\n  "
        )
    else:
        insert = ("SELECT * FROM chosen UNION ALL SELECT * FROM fresh "
                  "WHERE date IS NULL OR premise_code IS NULL OR item_code IS NULL")
        refusals = ""
    return f"""
WITH {_MONTHS},
files AS (
  SELECT DISTINCT date, premise_code, item_code, price, source_month FROM price_feed
  WHERE source_month IN (SELECT year_month FROM found){date_range}),
fresh AS ({fresh}),
complete AS (SELECT * FROM fresh WHERE date IS NOT NULL AND premise_code IS NOT NULL AND item_code IS NOT NULL),
firsts AS (SELECT date, premise_code, item_code, MIN(source_month) AS first_month FROM complete GROUP BY ALL),
chosen AS (
  SELECT c.* FROM complete c JOIN firsts f
    ON c.date = f.date AND c.premise_code = f.premise_code AND c.item_code = f.item_code
   AND c.source_month = f.first_month),
inserted AS ({insert}),
refused AS (
  SELECT 1 FROM bad_status
  {null_dates}{refusals}UNION ALL SELECT 1 FROM inserted WHERE {_BAD_PRICE})"""


def _bulk(stored: bool, keyed: bool, lo: str | None = None, hi: str | None = None) -> str:
    return _bulk_ctes(stored, keyed, lo, hi) + f"""
SELECT {_CONFORMED}, source_month FROM inserted WHERE NOT EXISTS (SELECT 1 FROM refused)
"""


BULK_BACKFILL_SQL = _bulk(stored=True, keyed=True)
BULK_BACKFILL_KEYLESS_SQL = _bulk(stored=True, keyed=False)
INITIAL_BACKFILL_SQL = _bulk(stored=False, keyed=True)
INITIAL_BACKFILL_KEYLESS_SQL = _bulk(stored=False, keyed=False)
REPAIR_BACKFILL_RANGE_SQL = _bulk(stored=True, keyed=True, lo="2022-01-01", hi="2026-10-15")
BACKFILL_DAILY_COUNTS_SQL = f"SELECT date, COUNT(*) AS rows_inserted FROM ({BULK_BACKFILL_SQL}) GROUP BY date"

BACKFILL_SUMMARY_SQL = _bulk_ctes(stored=True, keyed=True) + """,
counts AS (SELECT source_month AS year_month, CAST(COUNT(*) AS INTEGER) AS n FROM inserted GROUP BY ALL),
dates AS (SELECT source_month AS year_month, list_sort(list(DISTINCT date)) AS dates
          FROM price_feed WHERE date IS NOT NULL GROUP BY ALL)
SELECT months.year_month, m.url, COALESCE(m.http_status = 200, FALSE) AS found,
  COALESCE(counts.n, 0) AS records_loaded,
  CASE WHEN m.http_status = 200 THEN COALESCE(dates.dates, []) ELSE [] END AS dates
FROM months LEFT JOIN feed_manifest m USING (year_month)
LEFT JOIN counts USING (year_month) LEFT JOIN dates USING (year_month)
WHERE NOT EXISTS (SELECT 1 FROM refused)
"""


def _catch_up(mark: str, keyed: bool) -> str:
    if keyed:
        insert = "SELECT * FROM fresh WHERE premise_code IS NOT NULL AND item_code IS NOT NULL"
        refusals = (
            "UNION ALL SELECT 1 FROM fresh WHERE premise_code IS NULL OR item_code IS NULL\n  "
            "UNION ALL SELECT 1 FROM (SELECT date, premise_code, item_code FROM fresh GROUP BY ALL HAVING COUNT(*) > 1)\n  "
        )
    else:
        insert = "SELECT * FROM fresh"
        refusals = ""
    return f"""
WITH mark AS (SELECT {mark} AS mark),
pending AS (
  SELECT DISTINCT strftime(CAST(d AS DATE), '%Y-%m') AS year_month
  FROM mark, generate_series(mark.mark, DATE '2026-12-31', INTERVAL 1 DAY) t(d)),
bad_status AS (
  SELECT 1 FROM pending LEFT JOIN feed_manifest m USING (year_month)
  WHERE m.http_status IS NULL OR m.http_status NOT IN (200, 404)),
files AS (
  SELECT DISTINCT p.date, p.premise_code, p.item_code, p.price, p.source_month FROM price_feed p
  JOIN feed_manifest m ON m.year_month = p.source_month AND m.http_status = 200
  WHERE p.date BETWEEN (SELECT mark FROM mark) AND DATE '2026-12-31'
    AND strftime(p.date, '%Y-%m') = p.source_month),
fresh AS (SELECT * FROM files f WHERE {_STORED}),
inserted AS ({insert}),
refused AS (
  SELECT 1 FROM bad_status
  {refusals}UNION ALL SELECT 1 FROM inserted WHERE {_BAD_PRICE})
SELECT {_CONFORMED} FROM inserted WHERE NOT EXISTS (SELECT 1 FROM refused)
"""


_LOG_MARK = "(SELECT COALESCE(MAX(processed_date), DATE '2022-01-01') FROM processing_log)"
INCREMENTAL_CATCH_UP_SQL = _catch_up(_LOG_MARK, keyed=True)
CATCH_UP_KEYLESS_SQL = _catch_up(_LOG_MARK, keyed=False)
CATCH_UP_WITHOUT_LOG_SQL = _catch_up("DATE '2022-01-01'", keyed=True)

LOAD_DAY_SQL = f"""
WITH files AS (
  SELECT DISTINCT date, premise_code, item_code, price FROM price_feed
  WHERE source_month = '2026-11' AND date = DATE '2026-11-15'),
fresh AS (SELECT * FROM files f WHERE {_STORED}),
refused AS (
  SELECT 1 FROM fresh WHERE premise_code IS NULL OR item_code IS NULL
  UNION ALL SELECT 1 FROM (SELECT date, premise_code, item_code FROM fresh GROUP BY ALL HAVING COUNT(*) > 1)
  UNION ALL SELECT 1 FROM fresh WHERE {_BAD_PRICE})
SELECT DATE '2026-11-15' AS processed_date, m.url AS file_url, CAST((SELECT COUNT(*) FROM fresh) AS INTEGER) AS records_loaded
FROM feed_manifest m WHERE m.year_month = '2026-11' AND NOT EXISTS (SELECT 1 FROM refused)
"""

APPEND_FILE_SQL = f"""
WITH rows AS (SELECT * FROM price_feed WHERE source_month = '2026-12')
SELECT {_CONFORMED} FROM rows
WHERE NOT EXISTS (SELECT 1 FROM rows WHERE {_BAD_PRICE})
  AND EXISTS (SELECT 1 FROM feed_manifest WHERE year_month = '2026-12' AND http_status = 200)
"""

APPEND_FILE_KEYED_SQL = """
WITH rows AS (
  SELECT date, CAST(premise_code AS VARCHAR) AS premise_code, CAST(item_code AS VARCHAR) AS item_code
  FROM price_feed WHERE source_month = '2026-12'),
keys AS (SELECT date, premise_code, item_code, COUNT(*) AS rows FROM rows GROUP BY ALL)
SELECT k.date, k.premise_code, k.item_code, k.rows,
  EXISTS (SELECT 1 FROM price_facts s WHERE s.date = k.date AND s.premise_code = k.premise_code
          AND s.item_code = k.item_code) AS stored
FROM keys k
WHERE k.rows > 1 OR k.date IS NULL OR k.premise_code IS NULL OR k.item_code IS NULL
   OR EXISTS (SELECT 1 FROM price_facts s WHERE s.date = k.date AND s.premise_code = k.premise_code
              AND s.item_code = k.item_code)
"""

LOAD_MONTH_SQL = f"""
WITH files AS (SELECT DISTINCT date, premise_code, item_code, price FROM price_feed WHERE source_month = '2026-11'),
fresh AS (SELECT * FROM files f WHERE {_STORED}),
refused AS (
  SELECT 1 FROM files WHERE date IS NULL
  UNION ALL SELECT 1 FROM fresh WHERE premise_code IS NULL OR item_code IS NULL
  UNION ALL SELECT 1 FROM (SELECT date, premise_code, item_code FROM fresh GROUP BY ALL HAVING COUNT(*) > 1)
  UNION ALL SELECT 1 FROM fresh WHERE {_BAD_PRICE})
SELECT '2026-11' AS year_month, m.url, CAST((SELECT COUNT(*) FROM fresh) AS INTEGER) AS records_loaded,
  (SELECT list_sort(list(DISTINCT date)) FROM files WHERE date IS NOT NULL) AS dates
FROM feed_manifest m WHERE m.year_month = '2026-11' AND NOT EXISTS (SELECT 1 FROM refused)
"""


def _backfill_log(now: str, url_of: str, count: str = "COALESCE(fc.n, 0)") -> str:
    return _bulk_ctes(stored=True, keyed=True) + f""",
file_counts AS (SELECT source_month, COUNT(*) AS n FROM inserted GROUP BY ALL),
file_dates AS (
  SELECT DISTINCT date, source_month FROM price_feed
  WHERE source_month IN (SELECT year_month FROM found) AND date IS NOT NULL),
per_date AS (
  SELECT date, MIN(source_month) AS first_month, MAX(source_month) AS last_month FROM file_dates GROUP BY date),
upd AS (
  SELECT p.date AS processed_date, {url_of} AS file_url, CAST({count} AS INTEGER) AS records_loaded
  FROM per_date p LEFT JOIN file_counts fc ON fc.source_month = p.last_month
  LEFT JOIN feed_manifest man ON man.year_month = p.first_month),
merged AS (
  SELECT COALESCE(l.processed_date, u.processed_date) AS processed_date,
    CASE WHEN u.processed_date IS NOT NULL THEN TIMESTAMP '{now}' ELSE l.processed_at END AS processed_at,
    CASE WHEN l.processed_date IS NOT NULL THEN l.file_url ELSE u.file_url END AS file_url,
    CASE WHEN u.processed_date IS NOT NULL THEN u.records_loaded ELSE l.records_loaded END AS records_loaded
  FROM processing_log l FULL OUTER JOIN upd u ON l.processed_date = u.processed_date)
SELECT * FROM merged WHERE NOT EXISTS (SELECT 1 FROM refused)
UNION ALL
SELECT processed_date, processed_at, file_url, records_loaded FROM processing_log WHERE EXISTS (SELECT 1 FROM refused)
"""


BACKFILL_LOG_SQL = _backfill_log("2027-01-02 00:00:00", "man.url")
#: A second identical run logs every date it saw again, with count 0 and the later time.
BACKFILL_RERUN_SQL = _backfill_log("2027-01-03 00:00:00", "man.url", "0")
#: The stopped-and-restarted run ends exactly as one uninterrupted run.
BACKFILL_RESTART_SQL = BACKFILL_LOG_SQL
#: Files read from the mirror: only dates logged for the first time take the new address.
BACKFILL_RELOCATED_FILES_SQL = _backfill_log(
    "2027-01-02 00:00:00", "'https://mirror.example.net/archive/price_' || p.first_month || '.parquet'"
)

def _catch_up_log() -> str:
    body = _catch_up(_LOG_MARK, keyed=True)
    ctes = body[: body.rindex("SELECT " + _CONFORMED)].rstrip()
    return ctes + """,
per_day AS (SELECT date, COUNT(*) AS n FROM inserted GROUP BY date),
upd AS (
  SELECT d.date AS processed_date, man.url AS file_url, CAST(d.n AS INTEGER) AS records_loaded
  FROM per_day d LEFT JOIN feed_manifest man ON man.year_month = strftime(d.date, '%Y-%m')),
merged AS (
  SELECT COALESCE(l.processed_date, u.processed_date) AS processed_date,
    CASE WHEN u.processed_date IS NOT NULL THEN TIMESTAMP '2027-01-02 00:00:00' ELSE l.processed_at END AS processed_at,
    CASE WHEN l.processed_date IS NOT NULL THEN l.file_url ELSE u.file_url END AS file_url,
    CASE WHEN u.processed_date IS NOT NULL THEN u.records_loaded ELSE l.records_loaded END AS records_loaded
  FROM processing_log l FULL OUTER JOIN upd u ON l.processed_date = u.processed_date)
SELECT * FROM merged WHERE NOT EXISTS (SELECT 1 FROM refused)
UNION ALL
SELECT processed_date, processed_at, file_url, records_loaded FROM processing_log WHERE EXISTS (SELECT 1 FROM refused)
"""


CATCH_UP_LOG_SQL = _catch_up_log()
#: A second catch-up finds nothing new and logs no day, so the log is as after the first.
CATCH_UP_RERUN_SQL = CATCH_UP_LOG_SQL
#: The stopped-and-restarted catch-up ends exactly as one uninterrupted run.
CATCH_UP_RESTART_SQL = CATCH_UP_LOG_SQL

CATCH_UP_SUMMARY_SQL = f"""
WITH inserted AS ({INCREMENTAL_CATCH_UP_SQL}),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series({_LOG_MARK}, DATE '2026-12-31', INTERVAL 1 DAY) t(d)),
candidates AS (
  SELECT date, COUNT(*) AS n FROM (SELECT DISTINCT date, premise_code, item_code, price FROM price_feed
    WHERE source_month = strftime(date, '%Y-%m')) GROUP BY date)
SELECT day AS processed_date, m.http_status = 200 AS file_read,
  CASE WHEN m.http_status = 200 THEN COALESCE(c.n, 0) ELSE 0 END AS candidate_rows,
  (SELECT COUNT(*) FROM inserted i WHERE i.date = day) AS rows_inserted
FROM days LEFT JOIN feed_manifest m ON m.year_month = strftime(day, '%Y-%m') LEFT JOIN candidates c ON c.date = day
WHERE EXISTS (SELECT 1 FROM inserted)
"""
