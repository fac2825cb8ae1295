"""DuckDB SQL amount expressions shared by the queries that cross-check the Spark plans."""

# With a 32-bit quantity, DuckDB would use 18-digit precision and overflow on the largest lines.
GROSS = "(quantity::BIGINT * order_items.list_price)::DECIMAL(38,2)"
NET = "(quantity::BIGINT * order_items.list_price * (1 - discount))::DECIMAL(38,4)"
NET_TOTAL = f"coalesce(sum({NET}), 0)"
