"""DuckDB SQL for the catalogue's runs, previews and exports, for cross-checking the Spark jobs."""

from tillbook.reporting import reports_sql
from tillbook.reporting.catalogue import REPORTS

RUN_ALL_REPORTS = " UNION ALL ".join(
    f"""
    SELECT {number} AS report_no, '{description}' AS description, 'ok' AS status,
           count(*) AS row_count
    FROM ({getattr(reports_sql, report.__name__.upper())})"""
    for number, (description, report) in REPORTS.items()
)

PREVIEW_REPORTS = f"""
WITH numbered AS (
    SELECT 5 AS report_no,
           row_number() OVER (ORDER BY total_sales DESC NULLS FIRST, store_name) AS row_no,
           ['store_name', 'total_sales'] AS names,
           [store_name, total_sales::VARCHAR] AS texts,
           count(*) OVER () AS total_rows
    FROM ({reports_sql.SALES_BY_STORE})
    UNION ALL
    SELECT 10,
           row_number() OVER (ORDER BY store_name, product_name, quantity),
           ['store_name', 'product_name', 'quantity'],
           [store_name, product_name, quantity::VARCHAR],
           count(*) OVER ()
    FROM ({reports_sql.STOCK_LISTING})
),
cells AS (
    SELECT *, unnest(names) AS column_name, unnest(texts) AS text FROM numbered WHERE row_no <= 20
)
SELECT report_no, row_no::INT AS row_no, column_name,
       CASE WHEN text IS NULL THEN 'NULL' WHEN length(text) > 30 THEN text[:27] || '...'
            ELSE text END AS cell,
       total_rows
FROM cells
"""

EXPORT_REPORTS_CSV = f"""
SELECT 'customers_sample' AS export_name, * FROM ({reports_sql.FIRST_CUSTOMERS})
UNION ALL BY NAME
SELECT 'orders_by_city' AS export_name, * FROM ({reports_sql.ORDERS_BY_CITY})
UNION ALL BY NAME
SELECT 'avg_price_by_category' AS export_name, * FROM ({reports_sql.AVG_PRICE_BY_CATEGORY})
"""
