"""Independent SQL statements (DuckDB dialect) of what jobs return, where SQL can state it.

NaN is tested as "neither finite nor infinite": DuckDB's isnan does not
recognise every NaN bit pattern found in landed files.

Each constant is an independent statement of what a job returns, written
against the tables registered as views under their own names. They use
methods different from the Spark jobs where possible: window ranking instead
of aggregates, DuckDB's ASOF JOIN instead of the dense price calendar, and a
brute-force regex cross join instead of word-keyed tagging. Tests compare the
jobs with them.
"""

# Stored bars: first usable bar per (ticker, date) of dictionary tickers in
# [2025-01-01, 2026-01-01), cleaned.
_STORED_BARS = """
usable AS (
  SELECT ticker, date, fetched_at, open, high, low, close,
         CASE WHEN adj_close IS NULL OR (NOT isfinite(adj_close) AND NOT isinf(adj_close)) THEN close ELSE adj_close END AS adj_close,
         CASE WHEN volume IS NULL OR (NOT isfinite(volume) AND NOT isinf(volume)) OR isinf(volume) THEN 0
              ELSE CAST(trunc(volume) AS BIGINT) END AS volume
  FROM price_bars
  WHERE date >= DATE '{start}' AND date < DATE '{end}'
    AND ticker IN (SELECT ticker FROM ticker_dictionary)
    AND open IS NOT NULL AND NOT (NOT isfinite(open) AND NOT isinf(open)) AND high IS NOT NULL AND NOT (NOT isfinite(high) AND NOT isinf(high))
    AND low IS NOT NULL AND NOT (NOT isfinite(low) AND NOT isinf(low)) AND close IS NOT NULL AND NOT (NOT isfinite(close) AND NOT isinf(close))
),
stored AS (
  SELECT ticker, date, open, high, low, close, adj_close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at) AS rn FROM usable
  ) WHERE rn = 1
)"""

STORED_PRICE_BARS_SQL = "WITH " + _STORED_BARS.format(start="2025-01-01", end="2026-01-01") + "\nSELECT * FROM stored"

WINDOWED_PRICE_BARS_SQL = "WITH " + _STORED_BARS.format(start="2025-04-02", end="2025-07-01") + "\nSELECT * FROM stored"

LATEST_VNTX_BARS_SQL = (
    "WITH " + _STORED_BARS.format(start="2025-01-01", end="2026-01-01")
    + "\nSELECT * FROM stored WHERE ticker = 'VNTX' ORDER BY date DESC LIMIT 5"
)

CLEAN_PRICES_SQL = """
SELECT ticker, date, fetched_at, open, high, low, close,
       CASE WHEN adj_close IS NULL OR (NOT isfinite(adj_close) AND NOT isinf(adj_close)) THEN close ELSE adj_close END AS adj_close,
       CASE WHEN volume IS NULL OR (NOT isfinite(volume) AND NOT isinf(volume)) OR isinf(volume) THEN 0 ELSE CAST(trunc(volume) AS BIGINT) END AS volume
FROM price_bars
WHERE open IS NOT NULL AND NOT (NOT isfinite(open) AND NOT isinf(open)) AND high IS NOT NULL AND NOT (NOT isfinite(high) AND NOT isinf(high))
  AND low IS NOT NULL AND NOT (NOT isfinite(low) AND NOT isinf(low)) AND close IS NOT NULL AND NOT (NOT isfinite(close) AND NOT isinf(close))
"""

REJECTED_PRICE_BARS_SQL = """
WITH flagged AS (
  SELECT ticker, date, fetched_at,
    CASE WHEN ticker NOT IN (SELECT ticker FROM ticker_dictionary WHERE ticker IS NOT NULL) THEN 'unknown_ticker'
         WHEN NOT (date >= DATE '2025-01-01' AND date < DATE '2026-01-01') THEN 'outside_window'
         WHEN open IS NULL OR (NOT isfinite(open) AND NOT isinf(open)) OR high IS NULL OR (NOT isfinite(high) AND NOT isinf(high)) OR low IS NULL OR (NOT isfinite(low) AND NOT isinf(low))
              OR close IS NULL OR (NOT isfinite(close) AND NOT isinf(close)) THEN 'missing_price'
    END AS reason
  FROM price_bars
)
SELECT ticker, date, fetched_at, reason FROM flagged WHERE reason IS NOT NULL
UNION ALL
SELECT ticker, date, fetched_at, 'duplicate' FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at) AS rn FROM flagged WHERE reason IS NULL
) WHERE rn > 1
"""

REVISED_PRICE_BARS_SQL = "WITH " + _STORED_BARS.format(start="2025-01-01", end="2026-01-01") + """,
kept AS (
  SELECT ticker, date, close AS kept_close, fetched_at AS kept_fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at) AS rn FROM usable
  ) WHERE rn = 1
),
later AS (
  SELECT u.ticker, u.date, u.close, u.fetched_at, k.kept_close, k.kept_fetched_at
  FROM usable u JOIN kept k USING (ticker, date) WHERE u.fetched_at > k.kept_fetched_at
)
SELECT ticker, date, any_value(kept_close) AS kept_close, any_value(kept_fetched_at) AS kept_fetched_at,
       arg_max(close, fetched_at) AS latest_close, max(fetched_at) AS latest_fetched_at,
       CAST(count(*) AS BIGINT) AS n_later
FROM later GROUP BY ticker, date HAVING bool_or(close <> kept_close)
"""

_TICKER_ITEMS = """
items AS (
  SELECT a.id, a.title, a.summary, a.published_at, s.pos, trim(s.item, ' ') AS ticker
  FROM articles a,
       LATERAL (SELECT unnest(string_split(a.tickers, ',')) AS item, generate_subscripts(string_split(a.tickers, ','), 1) AS pos) s
  WHERE a.tickers IS NOT NULL AND a.tickers <> ''
),
kept_items AS (
  SELECT id, title, summary, published_at, ticker,
         CAST(row_number() OVER (PARTITION BY id ORDER BY pos) - 1 AS INTEGER) AS pos
  FROM items WHERE ticker <> ''
)"""

EXPLODE_TICKERS_SQL = "WITH " + _TICKER_ITEMS + "\nSELECT id, pos, ticker FROM kept_items"

_FORWARD_ROWS = "WITH " + _STORED_BARS.format(start="2025-01-01", end="2026-01-01") + "," + _TICKER_ITEMS + """,
rows AS (
  SELECT id, title, summary, published_at, ticker, CAST(published_at AS DATE) AS day,
         CAST(published_at AS DATE) + 1 AS t1, CAST(published_at AS DATE) + 2 AS t2,
         CAST(published_at AS DATE) + 5 AS t5
  FROM kept_items WHERE published_at IS NOT NULL
),
based AS (
  SELECT r.*, b.date AS p0_date, b.close AS p0_close
  FROM rows r ASOF JOIN stored b ON r.ticker = b.ticker AND r.day >= b.date
),
priced AS (
  SELECT x.*, f1.date AS p1_date, f1.close AS p1_close, f2.date AS p2_date, f2.close AS p2_close,
         f5.date AS p5_date, f5.close AS p5_close
  FROM based x
  ASOF LEFT JOIN stored f1 ON x.ticker = f1.ticker AND x.t1 <= f1.date
  ASOF LEFT JOIN stored f2 ON x.ticker = f2.ticker AND x.t2 <= f2.date
  ASOF LEFT JOIN stored f5 ON x.ticker = f5.ticker AND x.t5 <= f5.date
)"""

FORWARD_RETURNS_SQL = _FORWARD_ROWS + """
SELECT id AS article_id, ticker, title, summary, published_at, p0_date, p1_date, p2_date, p5_date,
       (p1_close - p0_close) / p0_close AS ret_1d, (p2_close - p0_close) / p0_close AS ret_2d,
       (p5_close - p0_close) / p0_close AS ret_5d
FROM priced
WHERE p0_close <> 0 AND (p1_close IS NOT NULL OR p2_close IS NOT NULL OR p5_close IS NOT NULL)
"""

RETURNS_PREVIEW_SQL = "SELECT * FROM (" + FORWARD_RETURNS_SQL + ") ORDER BY ticker, published_at, article_id LIMIT 10"

ASOF_BACKWARD_SQL = "WITH " + _STORED_BARS.format(start="2025-01-01", end="2026-01-01") + "," + _TICKER_ITEMS + """,
pairs AS (SELECT DISTINCT id, ticker, CAST(published_at AS DATE) AS day FROM kept_items WHERE published_at IS NOT NULL)
SELECT p.id, p.ticker, p.day, b.date AS p0_date, b.close AS p0_close
FROM pairs p ASOF JOIN stored b ON p.ticker = b.ticker AND p.day >= b.date
"""

ASOF_FORWARD_SQL = "WITH " + _STORED_BARS.format(start="2025-01-01", end="2026-01-01") + "," + _TICKER_ITEMS + """,
pairs AS (SELECT DISTINCT id, ticker, CAST(published_at AS DATE) AS day FROM kept_items WHERE published_at IS NOT NULL),
targets AS (SELECT id, ticker, h AS horizon, day + h AS target_date FROM pairs, (VALUES (1), (2), (5)) v(h))
SELECT t.id, t.ticker, CAST(t.horizon AS INTEGER) AS horizon, t.target_date, b.date AS pn_date, b.close AS pn_close
FROM targets t ASOF JOIN stored b ON t.ticker = b.ticker AND t.target_date <= b.date
"""

RETURNS_RUN_METRICS_SQL = "WITH " + _STORED_BARS.format(start="2025-01-01", end="2026-01-01") + "," + _TICKER_ITEMS + """,
rows AS (SELECT id, ticker, CAST(published_at AS DATE) AS day FROM kept_items WHERE published_at IS NOT NULL),
based AS (SELECT r.*, b.close AS p0_close FROM rows r ASOF LEFT JOIN stored b ON r.ticker = b.ticker AND r.day >= b.date),
later AS (SELECT x.*, f.date AS first_after FROM based x ASOF LEFT JOIN stored f ON x.ticker = f.ticker AND x.day + 1 <= f.date),
status AS (
  SELECT CASE WHEN ticker NOT IN (SELECT ticker FROM stored) THEN 'no_prices'
              WHEN p0_close IS NULL THEN 'no_base'
              WHEN p0_close = 0 THEN 'zero_base'
              WHEN first_after IS NULL THEN 'no_later'
              ELSE 'kept' END AS s
  FROM later
)
SELECT CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE s = 'no_prices') AS BIGINT) AS no_prices,
       CAST(count(*) FILTER (WHERE s = 'no_base') AS BIGINT) AS no_base,
       CAST(count(*) FILTER (WHERE s = 'zero_base') AS BIGINT) AS zero_base,
       CAST(count(*) FILTER (WHERE s = 'no_later') AS BIGINT) AS no_later,
       CAST(count(*) FILTER (WHERE s = 'kept') AS BIGINT) AS kept
FROM status
"""

ARTICLES_BY_SOURCE_SQL = """
SELECT source, CAST(count(*) AS BIGINT) AS n_articles FROM articles GROUP BY source ORDER BY n_articles DESC, source
"""

TAGGED_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_tagged FROM articles WHERE tickers IS NOT NULL AND tickers <> ''"

LATEST_ARTICLES_SQL = "SELECT id, published_at, tickers, title FROM articles ORDER BY id DESC LIMIT 10"

LATEST_TAGGED_SQL = """
SELECT id, published_at, tickers, substring(coalesce(title, ''), 1, 60) AS title_preview
FROM articles WHERE tickers IS NOT NULL AND tickers <> '' AND published_at IS NOT NULL
ORDER BY published_at DESC, id DESC LIMIT 3
"""

MENTION_COUNTS_SQL = "WITH " + _TICKER_ITEMS + """
SELECT ticker, CAST(published_at AS DATE) AS day, CAST(count(DISTINCT id) AS BIGINT) AS n_articles
FROM kept_items WHERE published_at IS NOT NULL GROUP BY ticker, day
"""

COVERAGE_REPORT_SQL = "WITH " + _STORED_BARS.format(start="2025-01-01", end="2026-01-01") + """
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM articles WHERE published_at IS NULL) AS n_undated,
  (SELECT CAST(count(*) AS BIGINT) FROM articles WHERE published_at IS NOT NULL) AS n_dated,
  (SELECT CAST(count(*) AS BIGINT) FROM articles WHERE published_at IS NOT NULL AND tickers IS NOT NULL AND tickers <> '') AS n_dated_tagged,
  (SELECT min(published_at) FROM articles) AS first_published,
  (SELECT max(published_at) FROM articles) AS last_published,
  (SELECT min(date) FROM stored) AS first_price_date,
  (SELECT max(date) FROM stored) AS last_price_date
"""

CORRECTED_TIMESTAMPS_SQL = """
WITH usable AS (
  SELECT f.id, f.published_at, f.noted_at FROM timestamp_fixes f
  WHERE f.published_at IS NOT NULL AND f.id IN (SELECT id FROM articles)
),
winners AS (
  SELECT id, published_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY noted_at DESC, published_at DESC) AS rn FROM usable
  ) WHERE rn = 1
)
SELECT a.id, a.published_at AS old_published_at, w.published_at AS new_published_at
FROM articles a JOIN winners w USING (id)
"""

# Unicode white space as listed by the Unicode White_Space property, plus U+001C..U+001F.
_WS = r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_NORM = """
norm AS (
  SELECT id, trim(regexp_replace(lower(
           replace(replace(replace(replace(replace(replace(
             nfc_normalize(coalesce(title, '') || ' ' || coalesce(summary, '') || ' ' || coalesce(text, '')),
           '’', ''''), '‘', ''''), '”', '"'), '“', '"'), '–', '-'), '—', '-')),
         '""" + _WS + """+', ' ', 'g'), ' ') AS norm
  FROM articles
)"""

NORMALIZED_TEXT_SQL = "WITH " + _NORM + "\nSELECT id, norm FROM norm"

_PATTERNS = """
dict AS (SELECT ticker, name, aliases FROM ticker_dictionary WHERE regexp_matches(ticker, '[\\p{L}\\p{N}_]')),
names AS (
  SELECT ticker, name AS n FROM dict WHERE name IS NOT NULL
  UNION ALL SELECT ticker, unnest(aliases) AS n FROM dict WHERE aliases IS NOT NULL
),
cleaned AS (
  SELECT ticker, trim(regexp_replace(regexp_replace(lower(trim(n)), '[^\\p{L}\\p{N}_\\s''\\x{a0}\\x{2000}-\\x{200a}\\x{3000}]', ' ', 'g'), '""" + _WS + """+', ' ', 'g'), ' ') AS c
  FROM names WHERE n IS NOT NULL AND regexp_matches(n, '[\\p{L}\\p{N}]')
),
patterns AS (
  SELECT ticker, '(^|[^\\p{L}\\p{N}_])\\Q' || lower(ticker) || '\\E([^\\p{L}\\p{N}_]|$)' AS p FROM dict
  UNION ALL
  SELECT ticker, '(^|[^\\p{L}\\p{N}_])\\Q' || replace(c, ' ', '\\E\\s+\\Q') || '\\E'
         || CASE WHEN suffix(c, '''s') THEN '' ELSE '(''s)?' END || '([^\\p{L}\\p{N}_]|$)' AS p
  FROM cleaned WHERE c <> ''
)"""

TAGGED_TICKERS_SQL = "WITH " + _NORM + "," + _PATTERNS + """
SELECT DISTINCT n.id, p.ticker FROM norm n, patterns p WHERE regexp_matches(n.norm, p.p)
"""

URL_TITLE_CONFLICTS_SQL = """
WITH feeds AS (SELECT DISTINCT url FROM feed_registry WHERE url IS NOT NULL),
mapped AS (
  SELECT DISTINCT e.feed_url, e.fetched_at, e.entry_pos,
         substring(coalesce(e.link, ''), 1, 1024) AS url, substring(coalesce(e.title, ''), 1, 1024) AS title
  FROM news_entries e WHERE e.feed_url IN (SELECT url FROM feeds)
)
SELECT url, arg_min(title, (fetched_at, feed_url, entry_pos)) AS first_title,
       arg_max(title, (fetched_at, feed_url, entry_pos)) AS last_title,
       CAST(count(DISTINCT title) AS BIGINT) AS n_titles
FROM mapped GROUP BY url HAVING count(DISTINCT title) >= 2
"""
