"""Reference SQL for the sales history, ranking, audit and stock queries (DuckDB).

Plain restatements at the default run clock, used by the tests to check the
Spark jobs; views are named as the stored tables.
"""

from __future__ import annotations

from .reports_sql import AS_OF, DETAILS_CTES, FORECAST_CTES, POSITION_CTES

WINDOW6 = f"CAST(posting_date AS TIMESTAMP) >= {AS_OF} - INTERVAL 6 MONTH"

# Sales lines once per region whose company they carry, with their channel there.
REGION_LINES = """
  rc AS (SELECT DISTINCT region, company FROM channel_map WHERE region IN ('uae', 'qat')),
  gc AS (SELECT DISTINCT region, company, customer_group, channel FROM channel_map WHERE region IN ('uae', 'qat')),
  rl AS (
    SELECT l.*, rc.region, gc.channel
    FROM invoice_lines l JOIN rc ON l.company = rc.company
    LEFT JOIN gc ON gc.region = rc.region AND gc.company = l.company AND gc.customer_group = l.customer_group
  )"""


def _dsum(c: str) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(30, 6))) AS DOUBLE)"


MONTHLY_SALES_HISTORY_SQL = f"""WITH {REGION_LINES}
SELECT item_code, region, COALESCE(channel, 'unmapped') AS channel, CAST(date_trunc('month', posting_date) AS DATE) AS month,
  {_dsum('stock_qty')} AS units, {_dsum('amount')} AS net_amount, COUNT(*) AS line_count, COUNT(DISTINCT invoice) AS invoice_count
FROM rl WHERE item_code IS NOT NULL GROUP BY ALL
"""

VAT_SUMMARY_MONTHLY_SQL = f"""
SELECT company, CAST(date_trunc('month', posting_date) AS DATE) AS month,
  COALESCE({_dsum('amount')}, 0.0) AS net_amount, COALESCE({_dsum('vat_5_amount')}, 0.0) AS vat_amount,
  COALESCE({_dsum('total_tax')}, 0.0) AS total_tax, COALESCE({_dsum('total')}, 0.0) AS gross,
  COUNT(*) AS line_count, COUNT(DISTINCT invoice) AS invoice_count
FROM invoice_lines GROUP BY ALL
"""

ITEM_LIFECYCLE_SQL = f"""
SELECT item_code, first_sale_date, last_sale_date, active_months, line_count, total_units,
  item_code IN (SELECT item_code FROM item_master) AS catalogued
FROM (
  SELECT item_code, MIN(posting_date) AS first_sale_date, MAX(posting_date) AS last_sale_date,
    COUNT(DISTINCT date_trunc('month', posting_date)) AS active_months, COUNT(*) AS line_count,
    {_dsum('stock_qty')} AS total_units
  FROM invoice_lines WHERE item_code IS NOT NULL GROUP BY item_code
) t
"""

ITEM_PRICE_HISTORY_SQL = """
SELECT item_code, CAST(date_trunc('month', posting_date) AS DATE) AS month, MIN(rate) AS min_rate, MAX(rate) AS max_rate,
  CAST(AVG(CAST(rate AS DECIMAL(30, 6))) AS DOUBLE) AS mean_rate, COUNT(*) AS line_count
FROM invoice_lines WHERE item_code IS NOT NULL AND stock_qty > 0 AND rate > 0 GROUP BY ALL
"""

FUTURE_DATED_SALES_SQL = f"""
SELECT company, posting_date, COUNT(*) AS line_count, COUNT(DISTINCT invoice) AS invoice_count, {_dsum('stock_qty')} AS units
FROM invoice_lines WHERE posting_date > CAST({AS_OF} AS DATE) GROUP BY ALL
"""

RETURN_RATES_SQL = f"""WITH {REGION_LINES}
SELECT item_code, region, sold_units, returned_units,
  CASE WHEN sold_units <> 0 THEN returned_units / sold_units END AS return_rate
FROM (
  SELECT item_code, region,
    CAST(COALESCE(SUM(CASE WHEN stock_qty > 0 THEN CAST(stock_qty AS DECIMAL(30, 6)) END), 0) AS DOUBLE) AS sold_units,
    CAST(COALESCE(-SUM(CASE WHEN stock_qty < 0 THEN CAST(stock_qty AS DECIMAL(30, 6)) END), 0) AS DOUBLE) AS returned_units
  FROM rl WHERE item_code IS NOT NULL AND {WINDOW6} GROUP BY ALL
) t
"""

TOP_SELLERS_SQL = f"""WITH {FORECAST_CTES},
  u AS (
    SELECT 'uae' AS region, item_code, uae_units_sold_6m AS units FROM fc
    UNION ALL SELECT 'qat', item_code, qat_units_sold_6m FROM fc
  )
SELECT region, rank, item_code, units FROM (
  SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY units DESC, item_code) AS BIGINT) AS rank, item_code, units FROM u
) t WHERE rank <= 20
"""

TOP_CUSTOMERS_SQL = f"""WITH {REGION_LINES},
  c AS (
    SELECT region, customer, {_dsum('amount')} AS net_amount, COUNT(DISTINCT invoice) AS invoice_count
    FROM rl WHERE {WINDOW6} GROUP BY ALL
  )
SELECT region, rank, customer, net_amount, invoice_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY net_amount DESC NULLS LAST, customer NULLS FIRST) AS BIGINT) AS rank FROM c
) t WHERE rank <= 10
"""

CHANNEL_MIX_SQL = f"""WITH {REGION_LINES},
  b AS (
    SELECT substr(item_code, 1, 4) AS brand_code, region, channel, CAST(COALESCE(stock_qty, 0) AS DECIMAL(30, 6)) AS q
    FROM rl WHERE item_code IS NOT NULL AND {WINDOW6}
  ),
  present AS (SELECT DISTINCT brand_code, region FROM b WHERE channel IS NOT NULL),
  ch AS (SELECT * FROM (VALUES ('showroom'), ('ecommerce'), ('distribution')) t(channel)),
  u AS (
    SELECT p.brand_code, p.region, ch.channel,
      COALESCE((SELECT SUM(b.q) FROM b WHERE b.brand_code = p.brand_code AND b.region = p.region AND b.channel = ch.channel), 0) AS units
    FROM present p CROSS JOIN ch
  )
SELECT brand_code, region, channel, CAST(units AS DOUBLE) AS units,
  CASE WHEN SUM(units) OVER (PARTITION BY brand_code, region) <> 0
    THEN CAST(units AS DOUBLE) / CAST(SUM(units) OVER (PARTITION BY brand_code, region) AS DOUBLE) END AS share
FROM u
"""

ABC_CLASSIFICATION_SQL = f"""WITH {REGION_LINES},
  v AS (SELECT region, item_code, SUM(CAST(amount AS DECIMAL(30, 6))) AS value FROM rl WHERE item_code IS NOT NULL AND {WINDOW6} GROUP BY ALL),
  o AS (
    SELECT *, SUM(GREATEST(value, 0)) OVER (PARTITION BY region ORDER BY value DESC, item_code ROWS UNBOUNDED PRECEDING) AS cum,
      SUM(GREATEST(value, 0)) OVER (PARTITION BY region) AS tot
    FROM v
  )
SELECT region, item_code, CAST(value AS DOUBLE) AS value,
  CASE WHEN tot <> 0 THEN CAST(cum AS DOUBLE) / CAST(tot AS DOUBLE) END AS cum_share,
  CASE WHEN value <= 0 THEN 'C'
       WHEN COALESCE(CASE WHEN tot <> 0 THEN CAST(cum - GREATEST(value, 0) AS DOUBLE) / CAST(tot AS DOUBLE) END, 0) < 0.8 THEN 'A'
       WHEN COALESCE(CASE WHEN tot <> 0 THEN CAST(cum - GREATEST(value, 0) AS DOUBLE) / CAST(tot AS DOUBLE) END, 0) < 0.95 THEN 'B'
       ELSE 'C' END AS class
FROM o
"""

UNMAPPED_SALES_AUDIT_SQL = f"""
SELECT company, customer_group, reason, COUNT(*) AS line_count, {_dsum('stock_qty')} AS units, {_dsum('amount')} AS net_amount
FROM (
  SELECT l.*,
    CASE WHEN NOT EXISTS (SELECT 1 FROM channel_map m WHERE m.company = l.company AND m.region IN ('uae', 'qat')) THEN 'no_region'
         WHEN NOT EXISTS (SELECT 1 FROM channel_map m WHERE m.company = l.company AND m.customer_group = l.customer_group
                          AND m.region IN ('uae', 'qat')) THEN 'no_channel' END AS reason
  FROM invoice_lines l
) t WHERE reason IS NOT NULL GROUP BY ALL
"""

UNCATALOGUED_SALES_SQL = f"""
SELECT item_code, COUNT(*) AS line_count, {_dsum('stock_qty')} AS units, MIN(posting_date) AS first_date, MAX(posting_date) AS last_date
FROM invoice_lines
WHERE item_code IS NOT NULL AND {WINDOW6} AND item_code NOT IN (SELECT item_code FROM item_master)
GROUP BY item_code
"""

SALES_COLUMNS = (
    "item_code, invoice, posting_date, customer_group, customer, mode_of_payment, company, stock_qty, rate, amount, "
    "vat_5_rate, vat_5_amount, total_tax, total_other_charges, total"
)

DUPLICATE_SALES_LINES_SQL = f"""
SELECT {SALES_COLUMNS}, COUNT(*) AS copies FROM invoice_lines GROUP BY {SALES_COLUMNS} HAVING COUNT(*) >= 2
"""

INVOICE_AMOUNT_CHECKS_SQL = """
SELECT item_code, invoice, posting_date, 'vat' AS "check", amount * vat_5_rate / 100.0 AS expected, vat_5_amount AS actual
FROM invoice_lines
WHERE vat_5_rate IS NOT NULL AND vat_5_amount IS NOT NULL
  AND abs(CAST(vat_5_amount AS DECIMAL(30, 6)) - CAST(amount AS DECIMAL(30, 6)) * CAST(vat_5_rate AS DECIMAL(30, 6)) / 100) > 0.01
UNION ALL
SELECT item_code, invoice, posting_date, 'total', amount + total_tax + COALESCE(total_other_charges, 0.0), total
FROM invoice_lines
WHERE total_tax IS NOT NULL AND total IS NOT NULL
  AND abs(CAST(total AS DECIMAL(30, 6)) - (CAST(amount AS DECIMAL(30, 6)) + CAST(total_tax AS DECIMAL(30, 6))
          + COALESCE(CAST(total_other_charges AS DECIMAL(30, 6)), 0))) > 0.01
"""

ITEM_KEY_COLLISIONS_SQL = """
SELECT replace(item_code, '/', '-') AS doc_key, list_sort(list(DISTINCT item_code)) AS codes,
  COUNT(DISTINCT item_code) AS code_count, MAX(item_code) AS winner
FROM item_master WHERE item_code IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT item_code) >= 2
"""

BRAND_NAME_CONFLICTS_SQL = """
SELECT brand_code, variants, CAST(len(variants) AS BIGINT) AS variant_count, item_count, null_brand_items FROM (
  SELECT substr(item_code, 1, 4) AS brand_code, list_sort(list(DISTINCT brand) FILTER (WHERE brand IS NOT NULL)) AS variants,
    COUNT(*) AS item_count, COUNT(*) FILTER (WHERE brand IS NULL) AS null_brand_items
  FROM item_master GROUP BY 1
) t WHERE len(variants) >= 2
"""

REGION_STOCK_ROWS = """,
  srows AS (
    SELECT b.*, 'uae' AS region FROM bins b JOIN flags f ON b.warehouse = f.warehouse WHERE f.c_uae
    UNION ALL
    SELECT b.*, 'qat' AS region FROM bins b JOIN flags f ON b.warehouse = f.warehouse WHERE f.c_qat
  )"""

DEAD_STOCK_SQL = f"""WITH {POSITION_CTES},{DETAILS_CTES},{REGION_LINES}{REGION_STOCK_ROWS},
  oh AS (SELECT item_code, region, {_dsum('actual_qty')} AS on_hand FROM srows GROUP BY ALL)
SELECT oh.item_code, oh.region, substr(oh.item_code, 1, 4) AS brand_code, oh.on_hand, d.valuation_rate,
  oh.on_hand * d.valuation_rate AS stock_value,
  (SELECT MAX(posting_date) FROM rl WHERE rl.item_code = oh.item_code AND rl.region = oh.region) AS last_sale_date
FROM oh LEFT JOIN details d ON oh.item_code = d.item_code
WHERE oh.on_hand > 0
  AND NOT EXISTS (SELECT 1 FROM rl WHERE rl.item_code = oh.item_code AND rl.region = oh.region AND {WINDOW6})
"""

AVAILABLE_STOCK_POSITION_SQL = f"""WITH {POSITION_CTES}
SELECT b.item_code,
  CAST(SUM(CASE WHEN f.c_uae THEN CAST(b.actual_qty AS DECIMAL(30, 6)) - COALESCE(CAST(b.reserved_qty AS DECIMAL(30, 6)), 0) END) AS DOUBLE) AS uae_available_qty,
  CAST(SUM(CASE WHEN f.c_qat THEN CAST(b.actual_qty AS DECIMAL(30, 6)) - COALESCE(CAST(b.reserved_qty AS DECIMAL(30, 6)), 0) END) AS DOUBLE) AS qat_available_qty,
  CAST(SUM(CASE WHEN f.c_uae THEN COALESCE(CAST(b.reserved_qty AS DECIMAL(30, 6)), 0) END) AS DOUBLE) AS uae_reserved_qty,
  CAST(SUM(CASE WHEN f.c_qat THEN COALESCE(CAST(b.reserved_qty AS DECIMAL(30, 6)), 0) END) AS DOUBLE) AS qat_reserved_qty
FROM bins b LEFT JOIN flags f ON b.warehouse = f.warehouse
GROUP BY b.item_code HAVING COUNT(CASE WHEN f.c_uae THEN 1 END) > 0
"""

STOCK_VALUATION_SQL = f"""WITH {POSITION_CTES},{DETAILS_CTES}{REGION_STOCK_ROWS}
SELECT s.region, substr(s.item_code, 1, 4) AS brand_code, COUNT(DISTINCT s.item_code) AS item_count,
  {_dsum('s.actual_qty')} AS units, COALESCE(CAST(SUM(CAST(s.actual_qty * d.valuation_rate AS DECIMAL(30, 6))) AS DOUBLE), 0.0) AS value
FROM srows s LEFT JOIN details d ON s.item_code = d.item_code GROUP BY ALL
"""

WAREHOUSE_COVERAGE_SQL = f"""WITH {POSITION_CTES}
SELECT b.warehouse, COALESCE(bool_or(f.c_uae), false) AS counts_uae, COALESCE(bool_or(f.c_qat), false) AS counts_qat,
  CASE WHEN COALESCE(bool_or(f.c_uae), false) AND COALESCE(bool_or(f.c_qat), false) THEN 'both'
       WHEN COALESCE(bool_or(f.c_uae), false) THEN 'uae_only' WHEN COALESCE(bool_or(f.c_qat), false) THEN 'qat_only' ELSE 'none' END AS coverage,
  COUNT(*) AS bin_count, COUNT(DISTINCT b.item_code) AS item_count, {_dsum('b.actual_qty')} AS units
FROM bins b LEFT JOIN flags f ON b.warehouse = f.warehouse GROUP BY b.warehouse
"""

NEGATIVE_STOCK_SQL = f"""WITH {POSITION_CTES}
SELECT b.item_code, b.warehouse, b.actual_qty, COALESCE(f.c_uae, false) AS counts_uae, COALESCE(f.c_qat, false) AS counts_qat
FROM bins b LEFT JOIN flags f ON b.warehouse = f.warehouse WHERE b.actual_qty < 0
"""

ORACLE_SQL = {
    "monthly_sales_history": MONTHLY_SALES_HISTORY_SQL,
    "vat_summary_monthly": VAT_SUMMARY_MONTHLY_SQL,
    "item_lifecycle": ITEM_LIFECYCLE_SQL,
    "item_price_history": ITEM_PRICE_HISTORY_SQL,
    "future_dated_sales": FUTURE_DATED_SALES_SQL,
    "return_rates": RETURN_RATES_SQL,
    "top_sellers_by_region": TOP_SELLERS_SQL,
    "top_customers_by_region": TOP_CUSTOMERS_SQL,
    "channel_mix_by_brand": CHANNEL_MIX_SQL,
    "abc_classification": ABC_CLASSIFICATION_SQL,
    "unmapped_sales_audit": UNMAPPED_SALES_AUDIT_SQL,
    "uncatalogued_sales": UNCATALOGUED_SALES_SQL,
    "duplicate_sales_lines": DUPLICATE_SALES_LINES_SQL,
    "invoice_amount_checks": INVOICE_AMOUNT_CHECKS_SQL,
    "item_key_collisions": ITEM_KEY_COLLISIONS_SQL,
    "brand_name_conflicts": BRAND_NAME_CONFLICTS_SQL,
    "dead_stock_report": DEAD_STOCK_SQL,
    "available_stock_position": AVAILABLE_STOCK_POSITION_SQL,
    "stock_valuation_by_region": STOCK_VALUATION_SQL,
    "warehouse_coverage": WAREHOUSE_COVERAGE_SQL,
    "negative_stock_report": NEGATIVE_STOCK_SQL,
}

