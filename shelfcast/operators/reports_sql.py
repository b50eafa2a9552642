"""Reference SQL for the replenishment reports, for DuckDB over the stored tables.

Each statement restates one report in plain, unfused SQL (separate aggregates,
then joins) at the default run clock, so a test can check the Spark plan —
which fuses scans and conditional sums — against an independent formulation.
Views are named as the stored tables: ``invoice_lines``, ``item_master``,
``bins``, ``channel_map`` and ``warehouse_rules``.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-12-31 12:00:00'"
REGIONS = ("uae", "qat")
CHANNELS = ("showroom", "ecommerce", "distribution")
HORIZONS = (3, 4, 5, 6, 9)


def _window(months: int) -> str:
    return f"CAST(posting_date AS TIMESTAMP) >= {AS_OF} - INTERVAL {months} MONTH"


def _sums(suffix: str) -> str:
    cols = []
    for r in REGIONS:
        cols.append(f"SUM(CASE WHEN is_{r} THEN q ELSE 0 END) AS {r}_units_sold{suffix}")
        for c in CHANNELS:
            cols.append(f"SUM(CASE WHEN ch_{r} = '{c}' THEN q ELSE 0 END) AS {r}_{c}_sales{suffix}")
    return ",\n      ".join(cols)


def _tags() -> str:
    cols = []
    for r in REGIONS:
        cols.append(f"l.company IN (SELECT company FROM channel_map WHERE region = '{r}') AS is_{r}")
        cols.append(
            f"(SELECT max(m.channel) FROM channel_map m WHERE m.region = '{r}' "
            f"AND m.company = l.company AND m.customer_group = l.customer_group) AS ch_{r}"
        )
    return ",\n      ".join(cols)


def _forecast_select() -> str:
    cols = ["s.item_code"]
    for r in REGIONS:
        names = [f"{r}_units_sold"] + [f"{r}_{c}_sales" for c in CHANNELS]
        cols += [f"CAST(f.{n} AS DOUBLE) AS {n}" for n in names]
        cols += [f"CAST(s.{n}_6m AS DOUBLE) AS {n}_6m" for n in names]
        fast = " + ".join(f"COALESCE(f.{r}_{c}_sales, 0)" for c in CHANNELS)
        slow = " + ".join(f"s.{r}_{c}_sales_6m" for c in CHANNELS)
        cols += [
            f"CAST({fast} AS DOUBLE) / 3.0 AS {r}_monthly_forecast",
            f"CAST(ceil(CAST({fast} AS DOUBLE) / 3.0 * 4.0) AS BIGINT) AS {r}_4_month_forecast",
            f"CAST({slow} AS DOUBLE) / 6.0 AS {r}_monthly_forecast_6m",
            f"CAST(ceil(CAST({slow} AS DOUBLE) / 6.0 * 10.0) AS BIGINT) AS slow_{r}_forecast_10_months",
        ]
    return ",\n    ".join(cols)


# The forecast as CTEs: tagged slow-window lines, fast sums, slow sums, joined.
FORECAST_CTES = f"""
  tagged AS (
    SELECT l.item_code, l.posting_date, CAST(COALESCE(l.stock_qty, 0) AS DECIMAL(30, 6)) AS q,
      {_tags()}
    FROM invoice_lines l
    WHERE l.item_code IS NOT NULL AND {_window(6)}
  ),
  fast AS (
    SELECT item_code,
      {_sums('')}
    FROM tagged WHERE {_window(3)} GROUP BY item_code
  ),
  slow AS (
    SELECT item_code,
      {_sums('_6m')}
    FROM tagged GROUP BY item_code
  ),
  fc AS (
    SELECT
    {_forecast_select()}
    FROM slow s LEFT JOIN fast f ON s.item_code = f.item_code
  )"""


def _match(r: str, mode: str) -> str:
    return (
        f"EXISTS (SELECT 1 FROM warehouse_rules x WHERE x.region = '{r}' AND lower(x.mode) = '{mode}' "
        f"AND ((NOT x.is_prefix AND w.warehouse = x.pattern) OR (x.is_prefix AND starts_with(w.warehouse, x.pattern))))"
    )


def _flag(r: str) -> str:
    has_rules = f"EXISTS (SELECT 1 FROM warehouse_rules x WHERE x.region = '{r}')"
    has_include = f"EXISTS (SELECT 1 FROM warehouse_rules x WHERE x.region = '{r}' AND lower(x.mode) = 'include')"
    return f"({has_rules} AND NOT {_match(r, 'exclude')} AND ({_match(r, 'include')} OR NOT {has_include})) AS c_{r}"


POSITION_CTES = f"""
  flags AS (
    SELECT w.warehouse, {', '.join(_flag(r) for r in REGIONS)}
    FROM (SELECT DISTINCT warehouse FROM bins WHERE warehouse IS NOT NULL) w
  ),
  position AS (
    SELECT b.item_code,
      {', '.join(f"CAST(SUM(CASE WHEN f.c_{r} THEN CAST(b.actual_qty AS DECIMAL(30, 6)) END) AS DOUBLE) AS {r}_total_qty" for r in REGIONS)}
    FROM bins b LEFT JOIN flags f ON b.warehouse = f.warehouse
    GROUP BY b.item_code
    HAVING COUNT(CASE WHEN f.c_uae THEN 1 END) > 0
  )"""

DETAILS_CTES = """
  rates AS (
    SELECT item_code, AVG(CAST(valuation_rate AS DECIMAL(30, 6))) AS v
    FROM bins WHERE valuation_rate > 0 GROUP BY item_code
  ),
  details AS (
    SELECT i.item_code, i.item_name, i.brand, COALESCE(CAST(r.v AS DOUBLE), 0.0) AS valuation_rate
    FROM item_master i LEFT JOIN rates r ON i.item_code = r.item_code
  )"""

REGION_FORECAST_SQL = f"WITH {FORECAST_CTES}\nSELECT * FROM fc"

STOCK_POSITION_SQL = f"WITH {POSITION_CTES}\nSELECT * FROM position"

ITEM_DETAILS_SQL = f"WITH {DETAILS_CTES}\nSELECT * FROM details"

REORDER_POINT_SQL = f"""
SELECT item_code, units_sold, units_sold / 3.0 AS monthly_forecast, units_sold / 3.0 * 4.0 AS forecast_4_month,
       CAST(ceil(units_sold / 3.0 * 2.0) AS BIGINT) AS reorder_point
FROM (
  SELECT item_code, CAST(SUM(CAST(COALESCE(stock_qty, 0) AS DECIMAL(30, 6))) AS DOUBLE) AS units_sold
  FROM invoice_lines WHERE item_code IS NOT NULL AND {_window(3)} GROUP BY item_code
) t WHERE units_sold >= 2
"""

ALL_CTES = f"WITH {FORECAST_CTES},{POSITION_CTES},{DETAILS_CTES}"


def _demand_sql(r: str) -> str:
    sums = [f"fc.{r}_units_sold AS units_sold"] + [f"fc.{r}_{c}_sales" for c in CHANNELS]
    sums += [f"fc.{r}_units_sold_6m AS units_sold_6m"] + [f"fc.{r}_{c}_sales_6m" for c in CHANNELS]
    demands = [f"CAST(ceil(fc.{r}_monthly_forecast * {h}.0) AS BIGINT) - p.{r}_total_qty AS {r}_{h}_month_demand" for h in HORIZONS]
    return f"""{ALL_CTES}
SELECT fc.item_code, substr(fc.item_code, 1, 4) AS brand_code, {', '.join(sums)},
  fc.{r}_monthly_forecast, fc.{r}_monthly_forecast_6m, fc.slow_{r}_forecast_10_months,
  d.item_name, d.brand, d.valuation_rate, {', '.join(demands)},
  p.uae_total_qty AS uae_stock, p.qat_total_qty AS qat_stock
FROM fc JOIN details d ON fc.item_code = d.item_code LEFT JOIN position p ON fc.item_code = p.item_code
"""


DEMAND_REPORT_UAE_SQL = _demand_sql("uae")
DEMAND_REPORT_QAT_SQL = _demand_sql("qat")

COMBINED_FORECAST_SQL = f"""{ALL_CTES}
SELECT fc.item_code, fc.uae_monthly_forecast, fc.uae_4_month_forecast, fc.qat_monthly_forecast, fc.qat_4_month_forecast,
  d.item_name, d.brand, d.valuation_rate,
  CAST(ceil(fc.uae_monthly_forecast * 6.0) AS BIGINT) AS uae_6_month_forecast,
  CAST(ceil(fc.qat_monthly_forecast * 6.0) AS BIGINT) AS qat_6_month_forecast,
  p.uae_total_qty AS uae_stock, p.qat_total_qty AS qat_stock
FROM fc LEFT JOIN details d ON fc.item_code = d.item_code LEFT JOIN position p ON fc.item_code = p.item_code
"""

SHORTAGE_CTE = """,
  shortage AS (
    SELECT fc.item_code, substr(fc.item_code, 1, 4) AS brand_code, d.item_name, d.valuation_rate, d.brand,
      fc.uae_monthly_forecast, fc.qat_monthly_forecast,
      CAST(ceil(fc.uae_monthly_forecast * 2.0) AS BIGINT) - COALESCE(p.uae_total_qty, 0.0) AS uae_2_month_demand,
      CAST(ceil(fc.qat_monthly_forecast * 2.0) AS BIGINT) - COALESCE(p.qat_total_qty, 0.0) AS qat_2_month_demand,
      COALESCE(p.uae_total_qty, 0.0) AS uae_stock, COALESCE(p.qat_total_qty, 0.0) AS qat_stock
    FROM fc LEFT JOIN details d ON fc.item_code = d.item_code LEFT JOIN position p ON fc.item_code = p.item_code
  ),
  plan AS (
    SELECT item_code, brand_code, item_name, brand, valuation_rate, uae_2_month_demand, qat_2_month_demand,
      (uae_2_month_demand + qat_2_month_demand) * valuation_rate AS total_value
    FROM shortage WHERE uae_2_month_demand + qat_2_month_demand >= 1
  ),
  skus AS (
    SELECT replace(item_code, '/', '-') AS doc_key, replace(item_code, '/', '-') AS item_code, brand_code, item_name,
      brand, valuation_rate, uae_2_month_demand, qat_2_month_demand, total_value
    FROM (SELECT *, row_number() OVER (PARTITION BY replace(item_code, '/', '-') ORDER BY item_code DESC) AS rn FROM plan) t
    WHERE rn = 1
  )"""

DANGER_ZONE_SQL = f"""{ALL_CTES}{SHORTAGE_CTE}
SELECT * FROM shortage WHERE uae_2_month_demand > 0 OR qat_2_month_demand > 0
"""

PURCHASE_PLAN_SQL = f"{ALL_CTES}{SHORTAGE_CTE}\nSELECT * FROM plan"

SKU_SNAPSHOT_SQL = f"{ALL_CTES}{SHORTAGE_CTE}\nSELECT * FROM skus"

BRAND_ROLLUP_SQL = f"""{ALL_CTES}{SHORTAGE_CTE},
  brands AS (
    SELECT brand_code,
      (SELECT p2.brand FROM plan p2 WHERE p2.brand_code = p.brand_code AND p2.brand IS NOT NULL
       ORDER BY p2.item_code LIMIT 1) AS brand,
      COALESCE(CAST(SUM(CAST(total_value AS DECIMAL(30, 6))) AS DOUBLE), 0.0) AS total_value
    FROM plan p GROUP BY brand_code
  )
SELECT brand_code, brand, total_value,
  row_number() OVER (ORDER BY total_value DESC, brand_code) AS rank_by_value
FROM brands
"""

DASHBOARD_SUMMARY_SQL = f"""{ALL_CTES}{SHORTAGE_CTE},
  head AS (
    SELECT COALESCE(CAST(SUM(CAST(total_value AS DECIMAL(30, 6))) AS DOUBLE), 0.0) AS total_value,
      COUNT(DISTINCT brand_code) AS total_brands, COUNT(*) AS total_skus
    FROM skus
  )
SELECT total_value, total_brands, total_skus,
  CASE WHEN round(total_value) < 0 THEN '-' ELSE '' END || 'AED ' || format('{{:,}}', CAST(abs(round(total_value)) AS BIGINT)) AS total_value_text,
  format('{{:,}}', total_skus) AS total_skus_text
FROM head
"""

TRANSFER_SUGGESTIONS_SQL = f"""{ALL_CTES}{SHORTAGE_CTE},
  t AS (
    SELECT item_code, valuation_rate,
      CASE WHEN uae_2_month_demand > 0 THEN 'qat' ELSE 'uae' END AS from_region,
      CASE WHEN uae_2_month_demand > 0 THEN 'uae' ELSE 'qat' END AS to_region,
      CASE WHEN uae_2_month_demand > 0 THEN uae_2_month_demand ELSE qat_2_month_demand END AS shortage,
      CASE WHEN uae_2_month_demand > 0 THEN -qat_2_month_demand ELSE -uae_2_month_demand END AS surplus
    FROM shortage
    WHERE (uae_2_month_demand > 0 AND qat_2_month_demand < 0) OR (qat_2_month_demand > 0 AND uae_2_month_demand < 0)
  )
SELECT item_code, from_region, to_region, least(shortage, surplus) AS transfer_qty, shortage - least(shortage, surplus) AS buy_qty,
  valuation_rate, least(shortage, surplus) * valuation_rate AS transfer_value
FROM t
"""

DEMAND_CTES = f"""{ALL_CTES},
  d_uae AS ({DEMAND_REPORT_UAE_SQL.replace(ALL_CTES, '')}),
  d_qat AS ({DEMAND_REPORT_QAT_SQL.replace(ALL_CTES, '')})"""

OVERSTOCK_SQL = f"""{DEMAND_CTES}
SELECT item_code, 'uae' AS region, brand_code, -uae_6_month_demand AS surplus_units, valuation_rate,
  -uae_6_month_demand * valuation_rate AS surplus_value FROM d_uae WHERE uae_6_month_demand < 0
UNION ALL
SELECT item_code, 'qat', brand_code, -qat_6_month_demand, valuation_rate, -qat_6_month_demand * valuation_rate
FROM d_qat WHERE qat_6_month_demand < 0
"""


def _horizon_sums(r: str) -> str:
    sums = ", ".join(f"CAST(SUM(CAST({r}_{h}_month_demand AS DECIMAL(30, 6))) AS DOUBLE) AS demand_{h}m" for h in HORIZONS)
    return (
        f"SELECT '{r}' AS region, brand_code, COUNT(*) AS item_count, {sums}, "
        f"COUNT(*) FILTER (WHERE {r}_6_month_demand > 0) AS short_items_6m, "
        f"COUNT(*) FILTER (WHERE {r}_6_month_demand IS NULL) AS missing_stock_items FROM d_{r} GROUP BY brand_code"
    )


BRAND_DEMAND_HORIZONS_SQL = f"{DEMAND_CTES}\n{_horizon_sums('uae')}\nUNION ALL\n{_horizon_sums('qat')}\n"

STOCK_COVER_SQL = f"""WITH {FORECAST_CTES},{POSITION_CTES},
  s AS (
    SELECT fc.item_code, 'uae' AS region, fc.uae_monthly_forecast AS monthly_rate, COALESCE(p.uae_total_qty, 0.0) AS stock
    FROM fc LEFT JOIN position p ON fc.item_code = p.item_code
    UNION ALL
    SELECT fc.item_code, 'qat', fc.qat_monthly_forecast, COALESCE(p.qat_total_qty, 0.0)
    FROM fc LEFT JOIN position p ON fc.item_code = p.item_code
  )
SELECT item_code, region, monthly_rate, stock, CASE WHEN monthly_rate > 0 THEN stock / monthly_rate END AS cover_months,
  COALESCE(CASE WHEN monthly_rate > 0 THEN stock / monthly_rate END < 2, false) OR (monthly_rate > 0 AND stock <= 0) AS below_two_months
FROM s
"""

HORIZON_SWEEP_SQL = f"""{ALL_CTES},
  base AS (
    SELECT fc.item_code, substr(fc.item_code, 1, 4) AS brand_code, d.valuation_rate, fc.uae_monthly_forecast, fc.qat_monthly_forecast,
      COALESCE(p.uae_total_qty, 0.0) AS uae_stock, COALESCE(p.qat_total_qty, 0.0) AS qat_stock
    FROM fc LEFT JOIN details d ON fc.item_code = d.item_code LEFT JOIN position p ON fc.item_code = p.item_code
  ),
  h AS (SELECT CAST(range AS BIGINT) AS horizon_months FROM range(1, 13)),
  plan AS (
    SELECT h.horizon_months, b.brand_code, b.valuation_rate,
      (CAST(ceil(b.uae_monthly_forecast * h.horizon_months) AS BIGINT) - b.uae_stock)
      + (CAST(ceil(b.qat_monthly_forecast * h.horizon_months) AS BIGINT) - b.qat_stock) AS net
    FROM base b CROSS JOIN h
  )
SELECT horizon_months, COUNT(*) AS sku_count, COUNT(DISTINCT brand_code) AS brand_count,
  COALESCE(CAST(SUM(CAST(net * valuation_rate AS DECIMAL(30, 6))) AS DOUBLE), 0.0) AS total_value
FROM plan WHERE net >= 1 GROUP BY horizon_months
"""

FORECAST_TREND_GAP_SQL = f"""WITH {FORECAST_CTES}
SELECT item_code, 'uae' AS region, uae_monthly_forecast AS fast_rate, uae_monthly_forecast_6m AS slow_rate,
  uae_monthly_forecast - uae_monthly_forecast_6m AS gap,
  CASE WHEN uae_monthly_forecast_6m <> 0 THEN uae_monthly_forecast / uae_monthly_forecast_6m END AS ratio,
  slow_uae_forecast_10_months AS slow_forecast_10_months, CAST(ceil(uae_monthly_forecast * 10.0) AS BIGINT) AS fast_forecast_10_months
FROM fc
UNION ALL
SELECT item_code, 'qat', qat_monthly_forecast, qat_monthly_forecast_6m, qat_monthly_forecast - qat_monthly_forecast_6m,
  CASE WHEN qat_monthly_forecast_6m <> 0 THEN qat_monthly_forecast / qat_monthly_forecast_6m END,
  slow_qat_forecast_10_months, CAST(ceil(qat_monthly_forecast * 10.0) AS BIGINT)
FROM fc
"""

ORACLE_SQL = {
    "region_forecast": REGION_FORECAST_SQL,
    "stock_position": STOCK_POSITION_SQL,
    "item_details": ITEM_DETAILS_SQL,
    "reorder_point_report": REORDER_POINT_SQL,
    "demand_report_uae": DEMAND_REPORT_UAE_SQL,
    "demand_report_qat": DEMAND_REPORT_QAT_SQL,
    "combined_forecast_report": COMBINED_FORECAST_SQL,
    "danger_zone_report": DANGER_ZONE_SQL,
    "purchase_plan_publish": PURCHASE_PLAN_SQL,
    "sku_snapshot": SKU_SNAPSHOT_SQL,
    "brand_rollup": BRAND_ROLLUP_SQL,
    "dashboard_summary": DASHBOARD_SUMMARY_SQL,
    "transfer_suggestions": TRANSFER_SUGGESTIONS_SQL,
    "overstock_report": OVERSTOCK_SQL,
    "brand_demand_horizons": BRAND_DEMAND_HORIZONS_SQL,
    "stock_cover": STOCK_COVER_SQL,
    "horizon_sweep": HORIZON_SWEEP_SQL,
    "forecast_trend_gap": FORECAST_TREND_GAP_SQL,
}
