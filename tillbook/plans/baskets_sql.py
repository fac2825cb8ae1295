"""DuckDB reference queries for cross-checking the Spark basket analyses on small data."""

_MEMBERS = (
    "SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL"
)

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM ({_MEMBERS})),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM members a JOIN members b USING (order_id)
    WHERE a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, together / baskets_a AS confidence_ab, together / baskets_b AS confidence_ba,
       together * (SELECT count(DISTINCT order_id) FROM members) / (baskets_a * baskets_b) AS lift
FROM pairs
WHERE together >= 5
"""


def _extend_itemsets_sql(cte_name: str) -> str:
    return f"""
        SELECT order_id, list_append({cte_name}.items, product_id) AS items
        FROM {cte_name} JOIN members USING (order_id)
        WHERE product_id > {cte_name}.items[-1]
        QUALIFY count(*) OVER (PARTITION BY {cte_name}.items, product_id) >= 10"""


FREQUENT_PRODUCT_SETS = f"""
WITH members AS ({_MEMBERS}),
ones AS (SELECT order_id, [product_id] AS items FROM members),
twos AS ({_extend_itemsets_sql("ones")}),
threes AS ({_extend_itemsets_sql("twos")}),
fours AS ({_extend_itemsets_sql("threes")})
SELECT items[1] AS product_1, items[2] AS product_2, items[3] AS product_3, items[4] AS product_4,
       len(items)::INT AS set_size, count(*) AS baskets
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY items
"""
