WITH c AS (SELECT c_custkey, r_regionkey AS region_key FROM customer
           LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey),
o AS (SELECT o_orderkey, region_key FROM orders LEFT JOIN c ON c_custkey = o_custkey),
l AS (SELECT l_partkey, l_suppkey, region_key FROM lineitem LEFT JOIN o ON o_orderkey = l_orderkey),
p AS (SELECT p_partkey, region_key FROM part LEFT JOIN (SELECT DISTINCT l_partkey, region_key FROM l) ON l_partkey = p_partkey),
s AS (SELECT s_suppkey, region_key FROM supplier LEFT JOIN (SELECT DISTINCT l_suppkey, region_key FROM l) ON l_suppkey = s_suppkey),
placed AS (SELECT region_key, 'customer' AS table_name FROM c UNION ALL SELECT region_key, 'orders' FROM o
           UNION ALL SELECT region_key, 'lineitem' FROM l UNION ALL SELECT region_key, 'part' FROM p
           UNION ALL SELECT region_key, 'supplier' FROM s),
grid AS (SELECT region_key, table_name FROM (SELECT r_regionkey AS region_key FROM region UNION SELECT NULL)
         CROSS JOIN (SELECT unnest(['customer', 'orders', 'lineitem', 'part', 'supplier']) AS table_name))
SELECT g.region_key, g.table_name, count(p.table_name) AS n_rows
FROM grid g LEFT JOIN placed p ON p.table_name = g.table_name AND p.region_key IS NOT DISTINCT FROM g.region_key
GROUP BY g.region_key, g.table_name
