"""DuckDB SQL equivalents of the staff analyses, used to cross-check the Spark plans."""

from tillbook.plans.totals_sql import NET_TOTAL

_SALES = f"""
SELECT staff_id, staffs.store_id, count(DISTINCT order_id) AS orders, {NET_TOTAL} AS net
FROM staffs LEFT JOIN store_orders USING (staff_id) LEFT JOIN order_items USING (order_id)
GROUP BY ALL
"""

# Transitive closure of the hierarchy: every (member, ancestor) pair, including self-pairs.
_CHAINS = """
chains (member, above) AS (
    SELECT staff_id, staff_id FROM staffs
    UNION
    SELECT member, manager_id FROM chains JOIN staffs ON staff_id = above
    WHERE manager_id IN (SELECT staff_id FROM staffs)
)
"""

STAFF_SALES_RANKING = f"""
SELECT *, rank() OVER (PARTITION BY store_id ORDER BY net DESC) AS store_rank,
       net::DOUBLE / nullif(sum(net) OVER (PARTITION BY store_id), 0)::DOUBLE AS store_share
FROM ({_SALES}) SEMI JOIN stores USING (store_id)
"""

STAFF_REPORTING_CHAIN = f"""
WITH RECURSIVE {_CHAINS},
ends AS (
    SELECT staff_id AS above, if(manager_id IS NULL, 'top', 'unknown_manager') AS ending
    FROM staffs
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT staff_id FROM staffs)
)
SELECT member AS staff_id, coalesce(max(ending), 'circle') AS outcome, max(ends.above) AS top_id,
       if(count(ending) > 0, count(*) - 1, NULL)::INT AS depth
FROM chains LEFT JOIN ends USING (above)
GROUP BY member
"""

MANAGER_TEAM_SALES = f"""
WITH RECURSIVE {_CHAINS}
SELECT above AS staff_id,
       count(*) FILTER (manager_id = above AND member != above) AS direct_reports,
       count(*) AS team_size, sum(orders)::BIGINT AS team_orders, sum(net) AS team_net
FROM ({_SALES}) JOIN staffs USING (staff_id) JOIN chains ON member = staff_id
GROUP BY above
"""
