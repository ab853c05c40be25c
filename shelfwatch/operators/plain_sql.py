"""Plain-SQL statements of the reports, for checking the Spark plans.

Each constant is one self-contained DuckDB query over the raw input tables,
registered as views named ``stock_snapshots``, ``segment_history`` and
``stock_landing``. They are written the straightforward way (row-level
windows over every stock row, joins without any pre-aggregation), so they
check the optimised Spark plans independently. Rounding scales, rounds to a
whole number and scales back, halves away from zero, as the Spark code does.
"""

# Stock rows with NaN and infinite balances read as NULL.
_STOCK = """stock AS (
  SELECT sku, site,
         CASE WHEN isnan(on_hand) OR isinf(on_hand) THEN NULL ELSE on_hand END AS on_hand,
         stock_date, loaded_at
  FROM stock_snapshots
)"""

# Current segment per key: newest day, then smallest value, NULL last.
_CURRENT = """cur AS (
  SELECT sku, site, segment FROM (
    SELECT sku, site, segment,
           row_number() OVER (PARTITION BY sku, site ORDER BY ingested_on DESC, segment ASC NULLS LAST) AS rn
    FROM segment_history
  ) WHERE rn = 1
)"""

_UNIFIED = """unified AS (
  SELECT s.sku, s.site, coalesce(c.segment, 'sem segmentacao') AS segment, s.on_hand, s.stock_date
  FROM stock s LEFT JOIN cur c ON s.sku = c.sku AND s.site = c.site
)"""

# Every stock row with the previous row's balance and its rank from the end.
_ORDERED = """ordered AS (
  SELECT *,
         lag(on_hand) OVER (PARTITION BY sku, site ORDER BY stock_date, on_hand NULLS FIRST) AS prev,
         row_number() OVER (PARTITION BY sku, site ORDER BY stock_date DESC, on_hand DESC NULLS LAST) AS rn_desc
  FROM stock
)"""

_SERIES = """series AS (
  SELECT sku, site,
         count(*) AS n,
         count(*) FILTER (WHERE on_hand = 0) AS z,
         min(stock_date) FILTER (WHERE on_hand = 0) AS first_z,
         max(stock_date) FILTER (WHERE on_hand = 0) AS last_z,
         count(*) FILTER (WHERE on_hand = 0 AND (prev IS NULL OR prev <> 0)) AS episodes,
         avg(CAST(prev - on_hand AS DECIMAL(38, 9))) FILTER (WHERE on_hand < prev) AS m,
         count(*) FILTER (WHERE on_hand < prev) AS dc,
         sum(CAST(prev - on_hand AS DECIMAL(38, 9))) FILTER (WHERE on_hand < prev) AS dt,
         max(on_hand) FILTER (WHERE rn_desc = 1) AS current_stock,
         max(stock_date) AS last_date
  FROM ordered GROUP BY sku, site
)"""


def _cover(cur: str = "current_stock", n: str = "dc", total: str = "dt") -> str:
    """``cur * n / total`` rounded to 2 decimals, halves away from zero, in
    whole units of 1e-9 so that exact halves such as 1.375 stay exact."""
    num = f"(CAST(round(({cur}) * 1e9) AS HUGEINT) * ({n}))"
    den = f"CAST(({total}) * 1000000000 AS HUGEINT)"
    return (f"(CASE WHEN {den} = 0 THEN NULL ELSE "
            f"CAST(sign({num}) * ((200 * abs({num}) + {den}) // (2 * {den})) AS DOUBLE) / 100 END)")


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _share(part: str, whole: str, scale: int = 100, unit: int = 100) -> str:
    """``part * unit / whole`` of counts, rounded half away from zero in whole numbers."""
    return (f"(CASE WHEN {whole} <> 0 THEN CAST((CAST({part} AS HUGEINT) * {2 * unit * scale} + {whole}) // (2 * {whole}) AS DOUBLE)"
            f" / {scale} END)")


def _r(x: str, digits: int = 2) -> str:
    scale = 10**digits
    return f"(round(({x}) * {scale}) / {scale} + 0.0)"


UNIFIED_STOCK = _with(_STOCK, _CURRENT, _UNIFIED) + "SELECT sku, site, segment, on_hand, stock_date FROM unified"

LATEST_SEGMENT = _with(_CURRENT) + "SELECT sku, site, segment FROM cur"

UNIFIED_STOCK_AS_OF = _with(_STOCK) + """
SELECT sku, site, coalesce(segment, 'sem segmentacao') AS segment, on_hand, stock_date FROM (
  SELECT s.sku, s.site, s.on_hand, s.stock_date, h.segment,
         row_number() OVER (PARTITION BY s.rid ORDER BY h.ingested_on DESC NULLS LAST, h.segment ASC NULLS LAST) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM stock) s
  LEFT JOIN segment_history h
    ON s.sku = h.sku AND s.site = h.site AND h.ingested_on <= s.stock_date
) WHERE rn = 1"""

_PAIR_STATUS = """pairs AS (
  SELECT DISTINCT sku, site FROM stock_snapshots
), matched AS (
  SELECT p.sku, p.site,
         CASE WHEN h.sku IS NOT NULL AND h.segment IS NOT NULL THEN 'segmentacao' ELSE 'sem segmentacao' END AS status
  FROM pairs p LEFT JOIN segment_history h ON p.sku = h.sku AND p.site = h.site
)"""

SEGMENT_COVERAGE = "WITH " + _PAIR_STATUS + """
SELECT status AS segment_status, count(DISTINCT sku) AS sku_count
FROM matched WHERE sku IS NOT NULL GROUP BY status"""

UNSEGMENTED_SHARE = "WITH " + _PAIR_STATUS + """, cov AS (
  SELECT status AS segment_status, count(DISTINCT sku) AS sku_count
  FROM matched WHERE sku IS NOT NULL GROUP BY status
)
SELECT segment_status, sku_count, """ + _share("sku_count", "sum(sku_count) OVER ()") + " AS share_pct FROM cov"

SKU_MATCH_COUNTS = """
SELECT (SELECT count(DISTINCT sku) FROM stock_snapshots) AS stock_skus,
       (SELECT count(DISTINCT s.sku) FROM stock_snapshots s
          WHERE EXISTS (SELECT 1 FROM segment_history h WHERE h.sku = s.sku AND h.site = s.site)) AS matched_skus"""

SEGMENT_MIX_BY_SITE = _with(_CURRENT) + """, series AS (
  SELECT DISTINCT p.sku, p.site, coalesce(c.segment, 'sem segmentacao') AS segment
  FROM (SELECT DISTINCT sku, site FROM stock_snapshots) p LEFT JOIN cur c ON p.sku = c.sku AND p.site = c.site
), counts AS (
  SELECT site, segment, count(*) AS series_count FROM series GROUP BY site, segment
)
SELECT site, segment, series_count,
       """ + _share("series_count", "sum(series_count) OVER (PARTITION BY site)") + """ AS share_pct
FROM counts"""

SEGMENT_TIE_CONFLICTS = """
WITH last_day AS (
  SELECT sku, site, max(ingested_on) AS d FROM segment_history GROUP BY sku, site
), day_rows AS (
  SELECT h.sku, h.site, h.ingested_on, h.segment
  FROM segment_history h JOIN last_day l ON h.sku = l.sku AND h.site = l.site AND h.ingested_on = l.d
)
SELECT sku, site, ingested_on,
       coalesce(list_sort(list(DISTINCT segment) FILTER (WHERE segment IS NOT NULL)), []) AS segments,
       bool_or(segment IS NULL) AS has_null
FROM day_rows GROUP BY sku, site, ingested_on
HAVING count(DISTINCT segment) + max(CASE WHEN segment IS NULL THEN 1 ELSE 0 END) >= 2"""

SEGMENT_VERSIONS_SCD = """
WITH kept AS (
  SELECT sku, site, segment, ingested_on FROM (
    SELECT sku, site, segment, ingested_on,
           row_number() OVER (PARTITION BY sku, site, ingested_on ORDER BY segment ASC NULLS LAST) AS rn
    FROM segment_history
  ) WHERE rn = 1
)
SELECT sku, site, segment, ingested_on AS valid_from,
       lead(ingested_on) OVER (PARTITION BY sku, site ORDER BY ingested_on) AS valid_to,
       lead(ingested_on) OVER (PARTITION BY sku, site ORDER BY ingested_on) IS NULL AS is_current
FROM kept"""

LOAD_SEGMENT_HISTORY = """
SELECT DISTINCT sku, site, segment, ingested_on, comment FROM segment_history
WHERE segment IS NULL OR segment IN ('A', 'B', 'C', 'D')"""


def _rate_by(keys: str, source: str = "unified", where: str = "") -> str:
    return f"""
SELECT {keys}, count(*) AS row_count, count(*) FILTER (WHERE on_hand = 0) AS stockout_rows,
       {_share("count(*) FILTER (WHERE on_hand = 0)", "count(*)")} AS stockout_pct
FROM {source} {where} GROUP BY {keys}"""


_U = _with(_STOCK, _CURRENT, _UNIFIED)

STOCKOUT_BY_SEGMENT = _U + _rate_by("segment")
STOCKOUT_BY_SEGMENT_LAST_DAY = _U + _rate_by(
    "segment", where="WHERE stock_date = (SELECT max(stock_date) FROM stock_snapshots)"
)
STOCKOUT_BY_SITE_SEGMENT = _U + _rate_by("site, segment")
DAILY_STOCKOUT_TREND = _U + _rate_by("stock_date, segment")
MONTHLY_STOCKOUT_BY_SEGMENT = _with(
    _STOCK, _CURRENT, _UNIFIED,
    "months AS (SELECT CAST(date_trunc('month', stock_date) AS DATE) AS month, segment, on_hand FROM unified)",
) + _rate_by("month, segment", source="months")

CRITICAL_STOCKOUTS = _U + """
SELECT stock_date, site, sku, segment, on_hand + 0.0 AS on_hand FROM unified
WHERE stock_date = (SELECT max(stock_date) FROM stock_snapshots) AND segment = 'A' AND on_hand = 0"""

_S = _with(_STOCK, _CURRENT, _ORDERED, _SERIES)

STOCKOUT_HISTORY = _S + """
SELECT s.sku, s.site, coalesce(c.segment, 'sem segmentacao') AS segment,
       s.z AS stockout_days, """ + _share("s.z", "s.n", 10000, 1) + """ AS stockout_rate,
       s.first_z AS first_stockout, s.last_z AS last_stockout, s.episodes AS episode_count,
       CASE WHEN s.sku IS NULL OR s.site IS NULL THEN 'disponivel'
            WHEN s.current_stock = 0 THEN 'em ruptura' ELSE 'disponivel' END AS current_status
FROM series s LEFT JOIN cur c ON s.sku = c.sku AND s.site = c.site"""

STOCKOUT_SUMMARY = _S + """
SELECT sku, site, z AS stockout_days, """ + _share("z", "n", 10000, 1) + """ AS stockout_rate,
       first_z AS first_stockout, last_z AS last_stockout, episodes AS episode_count
FROM series"""

CURRENT_STOCK = _with(_STOCK, _ORDERED) + """
SELECT sku, site, on_hand AS current_stock, stock_date FROM ordered WHERE rn_desc = 1"""

CURRENT_STATUS = _with(_STOCK, _ORDERED) + """
SELECT sku, site, CASE WHEN on_hand = 0 THEN 'em ruptura' ELSE 'disponivel' END AS current_status
FROM ordered WHERE rn_desc = 1"""

FLAG_STOCKOUTS = _with(_STOCK) + """
SELECT sku, site, on_hand, stock_date, CASE WHEN on_hand = 0 THEN 1 ELSE 0 END AS is_stockout FROM stock"""

EPISODE_STARTS = _with(_STOCK, _ORDERED) + """
SELECT sku, site, on_hand, stock_date,
       CASE WHEN on_hand = 0 AND (prev IS NULL OR prev <> 0) THEN 1 ELSE 0 END AS is_episode_start
FROM ordered"""

EPISODE_STARTS_STRICT = _with(_STOCK, _ORDERED) + """
SELECT sku, site, on_hand, stock_date,
       CASE WHEN on_hand = 0 AND prev > 0 THEN 1 ELSE 0 END AS is_episode_start
FROM ordered"""

STOCK_CHANGES = _with(_STOCK, _ORDERED) + """
SELECT sku, site, on_hand, stock_date, on_hand - prev AS stock_change FROM ordered"""

LAST_DAY_SNAPSHOT = """
SELECT sku, site, on_hand, stock_date, loaded_at FROM stock_snapshots
WHERE stock_date = (SELECT max(stock_date) FROM stock_snapshots)"""

STOCK_BY_SERIES = _with(_STOCK) + """
SELECT sku, site, stock_date, on_hand, count(*) AS copies FROM stock GROUP BY ALL"""

MEAN_CONSUMPTION = _S + "SELECT sku, site, m AS mean_consumption FROM series WHERE m IS NOT NULL"

STALE_SERIES = _S + """
SELECT sku, site, last_date AS last_stock_date,
       CAST((SELECT max(stock_date) FROM stock_snapshots) - last_date AS INTEGER) AS days_silent,
       current_stock AS last_on_hand,
       CASE WHEN current_stock = 0 THEN 'em ruptura' ELSE 'disponivel' END AS current_status
FROM series WHERE last_date < (SELECT max(stock_date) FROM stock_snapshots)"""

# Run ids: each zero row's run is numbered by the count of starts up to it;
# identical rows are peers of one range frame, so copies share their run id.
_RUNS = """runs AS (
  SELECT *, sum(CASE WHEN on_hand = 0 AND (prev IS NULL OR prev <> 0) THEN 1 ELSE 0 END)
              OVER (PARTITION BY sku, site ORDER BY stock_date, on_hand NULLS FIRST
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM (SELECT *, lag(on_hand) OVER (PARTITION BY sku, site ORDER BY stock_date, on_hand NULLS FIRST) AS prev,
               row_number() OVER (PARTITION BY sku, site ORDER BY stock_date DESC, on_hand DESC NULLS LAST) AS rn_desc
        FROM stock)
), episodes AS (
  SELECT sku, site, min(stock_date) AS start_date, max(stock_date) AS end_date,
         count(*) AS episode_rows, bool_or(rn_desc = 1) AS ongoing
  FROM runs WHERE on_hand = 0 GROUP BY sku, site, ep
)"""

STOCKOUT_EPISODES = _with(_STOCK, _RUNS) + "SELECT sku, site, start_date, end_date, episode_rows, ongoing FROM episodes"

LONGEST_STOCKOUT_EPISODES = _with(_STOCK, _CURRENT, _RUNS) + """
SELECT segment, rank, sku, site, start_date, end_date, episode_rows FROM (
  SELECT coalesce(c.segment, 'sem segmentacao') AS segment, e.*,
         CAST(row_number() OVER (PARTITION BY coalesce(c.segment, 'sem segmentacao')
              ORDER BY e.episode_rows DESC, e.start_date, e.sku NULLS LAST, e.site NULLS LAST) AS INTEGER) AS rank
  FROM episodes e LEFT JOIN cur c ON e.sku = c.sku AND e.site = c.site
) WHERE rank <= 10"""

CRITICAL_OPEN_STOCKOUTS = _with(_STOCK, _CURRENT, _RUNS, _ORDERED, _SERIES) + """
SELECT e.sku, e.site, e.start_date AS open_since, e.episode_rows AS open_rows,
       s.z AS stockout_days, s.episodes AS episode_count
FROM episodes e
JOIN series s ON e.sku = s.sku AND e.site = s.site
JOIN cur c ON e.sku = c.sku AND e.site = c.site
WHERE e.ongoing AND c.segment = 'A'"""

STOCKOUT_PARETO_SKUS = _with(_STOCK) + """, c AS (
  SELECT sku, count(*) AS stockout_rows FROM stock WHERE sku IS NOT NULL AND on_hand = 0 GROUP BY sku
)
SELECT sku, stockout_rows,
       row_number() OVER (ORDER BY stockout_rows DESC, sku) AS rank,
       sum(stockout_rows) OVER (ORDER BY stockout_rows DESC, sku ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         * 1.0 / sum(stockout_rows) OVER () AS cumulative_share
FROM c"""

TOP_STOCKOUT_SERIES_PER_SITE = "WITH h AS (" + STOCKOUT_HISTORY + """)
SELECT site, rank, sku, segment, stockout_rate, stockout_days, episode_count, current_status FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY site ORDER BY stockout_rate DESC, stockout_days DESC,
                                    episode_count DESC, sku NULLS LAST) AS INTEGER) AS rank
  FROM h
) WHERE rank <= 20"""

UNCLASSIFIED_SERIES_BACKLOG = _S + """
SELECT s.sku, s.site,
       CASE WHEN EXISTS (SELECT 1 FROM segment_history h WHERE h.sku = s.sku AND h.site = s.site)
            THEN 'declassified' ELSE 'no_version' END AS reason,
       s.n AS row_count, s.z AS stockout_rows, s.current_stock
FROM series s LEFT JOIN cur c ON s.sku = c.sku AND s.site = c.site
WHERE c.segment IS NULL"""

DAYS_OF_COVER = _S + """, keyed AS (
  SELECT sku, site, current_stock, dc, CASE WHEN sku IS NOT NULL AND site IS NOT NULL THEN m END AS m,
         CASE WHEN sku IS NOT NULL AND site IS NOT NULL THEN dt END AS dt FROM series
)
SELECT sku, site, current_stock, """ + _r("coalesce(m, 0)") + " AS mean_consumption, " + _cover() + " AS cover_days FROM keyed"

SKU_SPREAD = CURRENT_STOCK.replace(
    "SELECT sku, site, on_hand AS current_stock, stock_date FROM ordered WHERE rn_desc = 1",
    "SELECT sku, max(on_hand) AS sku_max_stock, min(on_hand) AS sku_min_stock FROM ordered WHERE rn_desc = 1 GROUP BY sku",
)


def _plan(excess: int = 45, donor: str = "units", as_of: bool = False) -> str:
    stock_src = _STOCK
    cur_src = _CURRENT
    if as_of:
        cutoff = "(SELECT max(stock_date) FROM stock_snapshots)"
        stock_src = _STOCK.replace("FROM stock_snapshots", f"FROM stock_snapshots WHERE stock_date <= {cutoff}")
        cur_src = _CURRENT.replace("FROM segment_history", f"FROM segment_history WHERE ingested_on <= {cutoff}")
    if donor == "units":
        signal = """CASE WHEN p.sku IS NOT NULL AND sp.hi > 20 AND sp.lo = 0 AND p.current_stock = sp.hi
            THEN 'candidato a redistribuicao' ELSE 'sem oportunidade clara' END"""
    else:
        signal = "CASE WHEN p.cover_days > 20 THEN 'candidato a redistribuicao' ELSE 'sem oportunidade clara' END"
    return _with(stock_src, cur_src, _ORDERED, _SERIES) + f""", base AS (
  SELECT s.sku, s.site, coalesce(c.segment, 'sem segmentacao') AS segment, s.current_stock,
         CASE WHEN s.sku IS NULL OR s.site IS NULL THEN NULL ELSE s.m END AS m,
         CASE WHEN s.sku IS NULL OR s.site IS NULL THEN NULL ELSE s.dt END AS dt, s.dc
  FROM series s LEFT JOIN cur c ON s.sku = c.sku AND s.site = c.site
), p AS (
  SELECT sku, site, segment, current_stock, {_r("coalesce(m, 0)")} AS mean_consumption,
         {_cover()} AS cover_days
  FROM base
), sp AS (
  SELECT sku, max(current_stock) AS hi, min(current_stock) AS lo FROM p GROUP BY sku
)
SELECT p.sku, p.site, p.segment, p.current_stock, p.mean_consumption, p.cover_days,
       CASE WHEN p.current_stock = 0 AND p.segment = 'A' THEN 'ressuprimento urgente'
            WHEN p.current_stock = 0 THEN 'ressuprimento imediato'
            WHEN p.cover_days IS NULL AND p.current_stock > 0 THEN 'sem historico de consumo'
            WHEN p.cover_days < 5 THEN 'ressuprimento urgente'
            WHEN p.cover_days BETWEEN 5 AND 15 THEN 'monitorar ressuprimento'
            WHEN p.cover_days > {excess} THEN 'excesso de estoque'
            ELSE 'estoque saudavel' END AS replenishment_action,
       {signal} AS redistribution_signal
FROM p LEFT JOIN sp ON p.sku = sp.sku"""


REPLENISHMENT_PLAN = _plan()
REPLENISHMENT_PLAN_EXCESS30 = _plan(excess=30)
REDISTRIBUTION_BY_COVER = _plan(donor="cover")
REPLENISHMENT_PLAN_AS_OF = _plan(as_of=True)

REPLENISHMENT_ACTION = "WITH plan AS (" + REPLENISHMENT_PLAN + """)
SELECT sku, site, segment, current_stock, cover_days, replenishment_action FROM plan"""

REDISTRIBUTION_SIGNAL = "WITH plan AS (" + CURRENT_STOCK + """), sp AS (
  SELECT sku, max(current_stock) AS hi, min(current_stock) AS lo FROM plan GROUP BY sku
)
SELECT p.sku, p.site, p.current_stock,
       CASE WHEN p.sku IS NOT NULL AND sp.hi > 20 AND sp.lo = 0 AND p.current_stock = sp.hi
            THEN 'candidato a redistribuicao' ELSE 'sem oportunidade clara' END AS redistribution_signal
FROM plan p LEFT JOIN sp ON p.sku = sp.sku"""

TRANSFER_CANDIDATES = "WITH plan AS (" + REPLENISHMENT_PLAN + """)
SELECT d.sku, d.site AS donor_site, d.current_stock AS donor_stock, s.site AS short_site, s.segment AS short_segment
FROM plan d JOIN plan s ON d.sku = s.sku
WHERE d.redistribution_signal = 'candidato a redistribuicao' AND s.current_stock = 0"""

INVENTORY_KPIS = "WITH plan AS (" + REPLENISHMENT_PLAN + """)
SELECT site, count(*) AS series_count, sum(current_stock) AS total_stock,
       """ + _r("avg(CAST(cover_days AS DECIMAL(38, 9)))") + """ AS mean_cover_days,
       count(*) FILTER (WHERE segment = 'A' AND current_stock = 0) AS critical_stockouts,
       """ + _share("count(*) FILTER (WHERE current_stock = 0)", "count(*)") + """ AS stockout_pct
FROM plan GROUP BY site"""

REPLENISHMENT_SUMMARY = "WITH plan AS (" + REPLENISHMENT_PLAN + """)
SELECT segment, replenishment_action, redistribution_signal, count(*) AS series_count,
       sum(current_stock) AS total_current_stock
FROM plan GROUP BY segment, replenishment_action, redistribution_signal"""

INPUT_QUALITY = """
SELECT 'stock_null_key' AS check_name, count(*) FILTER (WHERE sku IS NULL OR site IS NULL) AS violations FROM stock_snapshots
UNION ALL SELECT 'stock_null_date', count(*) FILTER (WHERE stock_date IS NULL) FROM stock_snapshots
UNION ALL SELECT 'stock_null_balance', count(*) FILTER (WHERE on_hand IS NULL OR isnan(on_hand)) FROM stock_snapshots
UNION ALL SELECT 'stock_negative_balance', count(*) FILTER (WHERE on_hand < 0) FROM stock_snapshots
UNION ALL SELECT 'stock_duplicate_day',
  (SELECT count(*) FROM stock_snapshots) - (SELECT count(*) FROM (SELECT DISTINCT sku, site, stock_date FROM stock_snapshots))
UNION ALL SELECT 'segment_tied_versions', (SELECT count(*) FROM (""" + SEGMENT_TIE_CONFLICTS + """))
UNION ALL SELECT 'segment_invalid_label',
  count(*) FILTER (WHERE segment IS NOT NULL AND segment NOT IN ('A', 'B', 'C', 'D')) FROM segment_history
UNION ALL SELECT 'segment_without_stock', count(*) FROM (
  SELECT DISTINCT sku, site FROM segment_history h
  WHERE NOT EXISTS (SELECT 1 FROM stock_snapshots s WHERE s.sku = h.sku AND s.site = h.site))"""

# Here only NaN is an unknown balance.
_BALANCES = _STOCK.replace(" OR isinf(on_hand)", "")

DUPLICATE_SNAPSHOT_KEYS = _with(_BALANCES) + """
SELECT sku, site, stock_date, count(*) AS row_count, count(DISTINCT on_hand) AS distinct_balances,
       min(on_hand) AS min_on_hand, max(on_hand) AS max_on_hand,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM stock GROUP BY sku, site, stock_date HAVING count(*) >= 2"""

DEDUPE_STOCK_SNAPSHOTS = _with(_BALANCES) + """
SELECT sku, site, on_hand, stock_date, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sku, site, stock_date ORDER BY loaded_at DESC, on_hand DESC NULLS LAST) AS rn
  FROM stock
) WHERE rn = 1"""

SITE_FRESHNESS = """
SELECT site, count(*) AS row_count, max(stock_date) AS last_stock_date, max(loaded_at) AS last_loaded_at,
       count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - stock_date > 1) AS late_rows,
       CAST(max(CAST(timezone('UTC', loaded_at) AS DATE) - stock_date) AS INTEGER) AS max_delay_days
FROM stock_snapshots GROUP BY site"""

# Delivered lines parsed and validated.
_PARSED = """parsed AS (
  SELECT *,
         CASE WHEN coalesce(sku, '') = '' THEN 'empty_sku'
              WHEN coalesce(site, '') = '' THEN 'empty_site'
              WHEN on_hand IS NULL THEN 'bad_balance'
              WHEN stock_date IS NULL THEN 'bad_date' END AS reason
  FROM (
    SELECT line_id, file_name, line_no, codigo, projeto, saldo_em_estoque, date, received_at,
           upper(trim(codigo)) AS sku, trim(projeto) AS site,
           CASE WHEN regexp_full_match(trim(saldo_em_estoque), '-?[0-9]+([.,][0-9]+)?')
                THEN CAST(replace(trim(saldo_em_estoque), ',', '.') AS DOUBLE) END AS on_hand,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE
                WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE
           END AS stock_date
    FROM stock_landing
  )
), winners AS (
  SELECT sku, site, on_hand, stock_date, received_at AS loaded_at, line_id FROM (
    SELECT *, row_number() OVER (PARTITION BY sku, site, stock_date ORDER BY received_at DESC, line_id DESC) AS rn
    FROM parsed WHERE reason IS NULL
  ) WHERE rn = 1
)"""

LANDING_REJECTS = _with(_PARSED) + """
SELECT line_id, file_name, line_no, codigo, projeto, saldo_em_estoque, date, reason FROM parsed WHERE reason IS NOT NULL"""

DELIVERY_FILE_SUMMARY = _with(_PARSED) + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       min(stock_date) FILTER (WHERE reason IS NULL) AS min_stock_date,
       max(stock_date) FILTER (WHERE reason IS NULL) AS max_stock_date
FROM parsed GROUP BY file_name"""

INGEST_STOCK_DELIVERIES = _with(_PARSED) + """
SELECT sku, site, on_hand, stock_date, loaded_at FROM stock_snapshots s
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.sku = s.sku AND w.site = s.site AND w.stock_date = s.stock_date)
UNION ALL
SELECT sku, site, on_hand, stock_date, loaded_at FROM winners"""

RESTATEMENT_DIFFS = _with(_STOCK, _PARSED) + """, held AS (
  SELECT sku, site, stock_date, on_hand FROM (
    SELECT *, row_number() OVER (PARTITION BY sku, site, stock_date ORDER BY loaded_at DESC, on_hand DESC NULLS LAST) AS rn
    FROM stock
  ) WHERE rn = 1
)
SELECT w.sku, w.site, w.stock_date, h.on_hand AS previous_on_hand, w.on_hand AS new_on_hand,
       h.on_hand IS DISTINCT FROM w.on_hand AS changed, w.line_id
FROM winners w JOIN held h ON w.sku = h.sku AND w.site = h.site AND w.stock_date = h.stock_date"""

READ_STOCK = _with(_STOCK) + "SELECT sku, site, on_hand, stock_date, loaded_at FROM stock"

READ_SEGMENTS = "SELECT sku, site, segment, ingested_on, comment FROM segment_history"

# The default CSV export returns the rows of the stock-out rate per segment.
EXPORT_REPORT_CSV = STOCKOUT_BY_SEGMENT

# Episode starts of series whose current segment is A.
CRITICAL_EPISODE_STARTS = _with(_STOCK, _CURRENT, _ORDERED) + """
SELECT o.sku, o.site, o.stock_date FROM ordered o JOIN cur c ON o.sku = c.sku AND o.site = c.site
WHERE c.segment = 'A' AND o.on_hand = 0 AND (o.prev IS NULL OR o.prev <> 0)"""

# Safety stock and reorder point over a 7-day lead time, service factor per
# current segment (A 2.33, B 1.65, C 1.28, D 0.84, any other label 1.65).
REORDER_POINT = _with(_STOCK, _CURRENT, _ORDERED) + """, drops AS (
  SELECT sku, site,
         count(*) FILTER (WHERE on_hand < prev) AS drop_count,
         avg(CAST(prev - on_hand AS DECIMAL(38, 9))) FILTER (WHERE on_hand < prev) AS m,
         sum(CAST(prev - on_hand AS DECIMAL(38, 9))) FILTER (WHERE on_hand < prev) AS dt,
         sum(CAST(CAST(prev - on_hand AS DECIMAL(38, 9)) * CAST(prev - on_hand AS DECIMAL(38, 9)) AS DECIMAL(38, 6)))
           FILTER (WHERE on_hand < prev) AS dq,
         max(on_hand) FILTER (WHERE rn_desc = 1) AS current_stock
  FROM ordered GROUP BY sku, site
), moments AS (
  SELECT *, CASE WHEN drop_count >= 2 THEN sqrt(greatest(
           CAST(CAST(drop_count AS DECIMAL(20, 0)) * dq - CAST(dt * dt AS DECIMAL(38, 6)) AS DOUBLE), 0.0)
           / CAST(drop_count * (drop_count - 1) AS DOUBLE)) END AS sd
  FROM drops
), parts AS (
  SELECT d.*, coalesce(c.segment, 'sem segmentacao') AS segment,
         CASE coalesce(c.segment, '') WHEN 'A' THEN 2.33 WHEN 'B' THEN 1.65 WHEN 'C' THEN 1.28
              WHEN 'D' THEN 0.84 ELSE 1.65 END::DOUBLE AS z
  FROM moments d LEFT JOIN cur c ON d.sku = c.sku AND d.site = c.site
), sized AS (
  SELECT *, z * sd * sqrt(7.0) AS safety, """ + _r("CAST(dt AS DOUBLE) * 7.0 / CAST(drop_count AS DOUBLE) + z * sd * sqrt(7.0)") + """ AS rop FROM parts
)
SELECT sku, site, segment, current_stock, drop_count,
       """ + _r("m") + " AS mean_consumption, " + _r("sd") + " AS consumption_stddev, " + _r("safety") + """ AS safety_stock,
       rop AS reorder_point, current_stock <= rop AS order_now
FROM sized"""

# Stock-out rows per site and month weighted A 4, B 3, C 2, anything else 1.
STOCKOUT_COST_BY_SITE = _U + """, sm AS (
  SELECT site, CAST(date_trunc('month', stock_date) AS DATE) AS month,
         count(*) FILTER (WHERE on_hand = 0) AS stockout_rows,
         count(*) FILTER (WHERE on_hand = 0 AND segment = 'A') AS critical_stockout_rows,
         CAST(sum(CASE WHEN on_hand = 0 THEN CASE segment WHEN 'A' THEN 4 WHEN 'B' THEN 3 WHEN 'C' THEN 2 ELSE 1 END
                  ELSE 0 END) AS BIGINT) AS weighted_stockout_days
  FROM unified GROUP BY site, month
)
SELECT site, month, stockout_rows, critical_stockout_rows, weighted_stockout_days,
       """ + _share("weighted_stockout_days", "sum(weighted_stockout_days) OVER (PARTITION BY month)") + """ AS cost_share_pct,
       rank() OVER (PARTITION BY month ORDER BY weighted_stockout_days DESC) AS cost_rank
FROM sm"""

# Closed and open stock-out episodes per site and current segment, with their
# length in calendar days from the first to the last zero row.
STOCKOUT_RECOVERY_TIME = _with(_STOCK, _CURRENT, _RUNS) + """, ep AS (
  SELECT e.site, coalesce(c.segment, 'sem segmentacao') AS segment, e.ongoing,
         CAST(date_diff('day', e.start_date, e.end_date) + 1 AS BIGINT) AS days
  FROM episodes e LEFT JOIN cur c ON e.sku = c.sku AND e.site = c.site
)
SELECT site, segment,
       count(*) FILTER (WHERE NOT ongoing) AS closed_episodes,
       """ + _r("avg(CAST(days AS DOUBLE)) FILTER (WHERE NOT ongoing)") + """ AS mean_days_to_recover,
       max(days) FILTER (WHERE NOT ongoing) AS max_days_to_recover,
       count(*) FILTER (WHERE ongoing) AS open_episodes,
       """ + _r("avg(CAST(days AS DOUBLE)) FILTER (WHERE ongoing)") + """ AS mean_open_days
FROM ep GROUP BY site, segment"""

# Changes of the kept daily version's segment per key, NULL counting as a value.
SEGMENT_CHANGES = """
WITH kept AS (
  SELECT sku, site, segment, ingested_on FROM (
    SELECT sku, site, segment, ingested_on,
           row_number() OVER (PARTITION BY sku, site, ingested_on ORDER BY segment ASC NULLS LAST) AS rn
    FROM segment_history
  ) WHERE rn = 1
), l AS (
  SELECT *, lag(segment) OVER (PARTITION BY sku, site ORDER BY ingested_on) AS prev,
         row_number() OVER (PARTITION BY sku, site ORDER BY ingested_on) AS k
  FROM kept
)
SELECT sku, site, ingested_on AS changed_on, prev AS previous_segment, segment
FROM l WHERE k > 1 AND prev IS DISTINCT FROM segment"""

DEMAND_FILL_RATE = f"""WITH {_CURRENT}
SELECT m.site, coalesce(c.segment, 'sem segmentacao') AS segment, count(*) AS requests,
       sum(requested) AS requested_units, sum(least(quantity, requested)) AS served_units,
       sum(least(quantity, requested)) / nullif(sum(requested), 0) AS fill_rate,
       count(*) FILTER (WHERE quantity < requested AND bike_stopped) AS stopped_bikes
FROM stock_movements m LEFT JOIN cur c ON m.sku = c.sku AND m.site = c.site
WHERE kind = 'saida' AND isfinite(requested) AND isfinite(quantity)
GROUP BY 1, 2"""

STOCK_RECONCILIATION = f"""WITH balances AS (
  SELECT sku, site, stock_date, on_hand, lag(stock_date) OVER w AS from_date, lag(on_hand) OVER w AS opening
  FROM ({DEDUPE_STOCK_SNAPSHOTS}) WHERE sku IS NOT NULL AND site IS NOT NULL AND isfinite(on_hand)
  WINDOW w AS (PARTITION BY sku, site ORDER BY stock_date)
), pairs AS (
  SELECT b.sku, b.site, from_date, stock_date AS to_date, opening AS opening_balance,
         coalesce(sum(quantity) FILTER (WHERE kind = 'entrada' AND isfinite(quantity)), 0) AS receipts,
         coalesce(sum(quantity) FILTER (WHERE kind = 'saida' AND isfinite(quantity)), 0) AS issues,
         on_hand AS closing_balance
  FROM balances b LEFT JOIN stock_movements m
    ON m.sku = b.sku AND m.site = b.site AND m.moved_on > b.from_date AND m.moved_on <= b.stock_date
  WHERE from_date IS NOT NULL GROUP BY b.sku, b.site, from_date, stock_date, opening, on_hand
)
SELECT *, closing_balance - (opening_balance + receipts - issues) AS difference
FROM pairs WHERE abs(closing_balance - (opening_balance + receipts - issues)) > 0.001"""

REPAIR_SEGMENT_KEYS = r"""WITH stocked AS (
  SELECT DISTINCT sku, site, lower(regexp_replace(sku, '^\s+|\s+$', '', 'g')) AS a, lower(regexp_replace(site, '^\s+|\s+$', '', 'g')) AS b
  FROM stock_snapshots WHERE sku IS NOT NULL AND site IS NOT NULL
), typed AS (
  SELECT sku, site, count(*) AS version_count FROM segment_history h
  WHERE NOT EXISTS (SELECT 1 FROM stocked s WHERE s.sku = h.sku AND s.site = h.site) GROUP BY sku, site
)
SELECT t.sku, t.site, CASE count(s.sku) WHEN 0 THEN 'not_stocked' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END AS status,
       CASE WHEN count(s.sku) = 1 THEN min(s.sku) END AS stock_sku, CASE WHEN count(s.sku) = 1 THEN min(s.site) END AS stock_site,
       version_count
FROM typed t LEFT JOIN stocked s
  ON s.a = lower(regexp_replace(t.sku, '^\s+|\s+$', '', 'g')) AND s.b = lower(regexp_replace(t.site, '^\s+|\s+$', '', 'g'))
GROUP BY t.sku, t.site, version_count"""

# 15 days of consumption are each site's target; series without a key or a known balance are left out.
SUPPLY_PLAN = _S + """, sites AS (
  SELECT s.sku, coalesce(c.segment, 'sem segmentacao') AS segment, s.current_stock - 15 * coalesce(s.m, 0) AS over
  FROM series s LEFT JOIN cur c ON s.sku = c.sku AND s.site = c.site
  WHERE s.sku IS NOT NULL AND s.site IS NOT NULL AND s.current_stock IS NOT NULL
), items AS (
  SELECT sku, count(*) FILTER (WHERE over <= -1e-6) AS short_sites,
         count(*) FILTER (WHERE over <= -1e-6 AND segment = 'A') AS critical_short_sites,
         coalesce(sum(-over) FILTER (WHERE over <= -1e-6), 0) AS total_need, coalesce(sum(over) FILTER (WHERE over >= 1e-6), 0) AS surplus
  FROM sites GROUP BY sku
)
SELECT sku, short_sites, critical_short_sites, total_need, least(total_need, surplus) AS transfer_quantity,
       CASE WHEN total_need - surplus >= 1e-6 THEN total_need - surplus ELSE 0 END AS purchase_quantity
FROM items WHERE short_sites > 0"""

STOCKOUT_DURATION_CURVE = "WITH episodes AS (" + STOCKOUT_EPISODES + "), " + _CURRENT + """, lengths AS (
  SELECT coalesce(c.segment, 'sem segmentacao') AS segment, CAST(end_date - start_date + 1 AS INTEGER) AS days, ongoing
  FROM episodes e LEFT JOIN cur c ON e.sku = c.sku AND e.site = c.site
), steps AS (
  SELECT segment, days, count(*) FILTER (WHERE NOT ongoing) AS ended,
         (SELECT count(*) FROM lengths o WHERE o.segment = l.segment AND o.days >= l.days) AS at_risk
  FROM lengths l GROUP BY segment, days HAVING ended > 0
)
SELECT segment, days, at_risk, ended,
       (SELECT product(1 - b.ended / b.at_risk) FROM steps b WHERE b.segment = a.segment AND b.days <= a.days) AS still_out_share
FROM steps a"""

# Day by day: every balance is written out for each day that it holds.
NETWORK_STOCKOUTS = "WITH balances AS (" + DEDUPE_STOCK_SNAPSHOTS + """), spans AS (
  SELECT sku, site, on_hand, stock_date AS a,
         coalesce(lead(stock_date) OVER (PARTITION BY sku, site ORDER BY stock_date) - 1, stock_date) AS b
  FROM balances WHERE sku IS NOT NULL AND site IS NOT NULL AND isfinite(on_hand)
), held AS (
  SELECT sku, site, on_hand, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM spans
), empty AS (
  SELECT sku, day, day - CAST(row_number() OVER (PARTITION BY sku ORDER BY day) AS INTEGER) AS run
  FROM held GROUP BY sku, day HAVING count(*) >= 2 AND bool_and(on_hand = 0)
)
SELECT e.sku, min(e.day) AS start_date, max(e.day) AS end_date, CAST(max(e.day) - min(e.day) + 1 AS INTEGER) AS days,
       count(DISTINCT h.site) AS site_count, max(e.day) = (SELECT max(stock_date) FROM stock_snapshots) AS ongoing
FROM empty e JOIN held h ON h.sku = e.sku AND h.day = e.day GROUP BY e.sku, e.run"""

# The most probable segment of each series by how often its short requests stopped a bike.
SEGMENT_FROM_REQUESTS = _with(_CURRENT) + """, cases AS (
  SELECT m.sku, m.site, coalesce(any_value(c.segment), 'sem segmentacao') AS segment,
         count(*) AS n, count(*) FILTER (WHERE bike_stopped) AS k
  FROM stock_movements m LEFT JOIN cur c ON m.sku = c.sku AND m.site = c.site
  WHERE kind = 'saida' AND isfinite(quantity) AND isfinite(requested) AND quantity < requested
    AND bike_stopped IS NOT NULL AND m.sku IS NOT NULL AND m.site IS NOT NULL
  GROUP BY m.sku, m.site
), model AS (
  SELECT segment AS option, count(*) AS series, (sum(k) + 0.5) / (sum(n) + 1) AS share
  FROM cases WHERE segment IN ('A', 'B', 'C', 'D') GROUP BY segment
), scored AS (
  SELECT *, ln(series) + k * ln(share) + (n - k) * ln(1 - share) AS score FROM cases LEFT JOIN model ON true
), best AS (
  SELECT *, row_number() OVER (PARTITION BY sku, site ORDER BY score DESC, option) AS place,
         exp(score - max(score) OVER (PARTITION BY sku, site)) AS weight
  FROM scored
)
SELECT sku, site, any_value(segment) AS segment, any_value(n) AS short_requests, any_value(k) AS stopped_bikes,
       max(option) FILTER (WHERE place = 1) AS suggested_segment, 1 / sum(weight) AS confidence
FROM best GROUP BY sku, site"""
