WITH cells AS (
    SELECT 'purchases' AS t, c, v FROM (UNPIVOT purchases ON "timestamp", transactionId, customerId, itemId, amountPaid INTO NAME c VALUE v)
    UNION ALL SELECT 'shoppers', c, v FROM (UNPIVOT (SELECT shopper_id::VARCHAR AS shopper_id, CustomerName, age::VARCHAR AS age, hair_color, city FROM shoppers) ON shopper_id, CustomerName, age, hair_color, city INTO NAME c VALUE v)
    UNION ALL SELECT 'customer', c, v FROM (UNPIVOT (SELECT c_custkey::VARCHAR AS c_custkey, c_name, c_nationkey::VARCHAR AS c_nationkey, c_mktsegment FROM customer) ON c_custkey, c_name, c_nationkey, c_mktsegment INTO NAME c VALUE v)
    UNION ALL SELECT 'orders', c, v FROM (UNPIVOT (SELECT o_orderkey::VARCHAR AS o_orderkey, o_custkey::VARCHAR AS o_custkey, o_orderstatus, o_orderpriority FROM orders) ON o_orderkey, o_custkey, o_orderstatus, o_orderpriority INTO NAME c VALUE v)
    UNION ALL SELECT 'lineitem', c, v FROM (UNPIVOT (SELECT l_orderkey::VARCHAR AS l_orderkey, l_partkey::VARCHAR AS l_partkey, l_suppkey::VARCHAR AS l_suppkey, l_linenumber::VARCHAR AS l_linenumber, l_returnflag, l_linestatus FROM lineitem) ON l_orderkey, l_partkey, l_suppkey, l_linenumber, l_returnflag, l_linestatus INTO NAME c VALUE v)
    UNION ALL SELECT 'part', c, v FROM (UNPIVOT (SELECT p_partkey::VARCHAR AS p_partkey, p_name, p_brand, p_type, p_size::VARCHAR AS p_size FROM part) ON p_partkey, p_name, p_brand, p_type, p_size INTO NAME c VALUE v)
    UNION ALL SELECT 'supplier', c, v FROM (UNPIVOT (SELECT s_suppkey::VARCHAR AS s_suppkey, s_name, s_nationkey::VARCHAR AS s_nationkey FROM supplier) ON s_suppkey, s_name, s_nationkey INTO NAME c VALUE v)
    UNION ALL SELECT 'nation', c, v FROM (UNPIVOT (SELECT n_nationkey::VARCHAR AS n_nationkey, n_name, n_regionkey::VARCHAR AS n_regionkey FROM nation) ON n_nationkey, n_name, n_regionkey INTO NAME c VALUE v)
    UNION ALL SELECT 'region', c, v FROM (UNPIVOT (SELECT r_regionkey::VARCHAR AS r_regionkey, r_name FROM region) ON r_regionkey, r_name INTO NAME c VALUE v)
), sizes(t, n) AS (
    SELECT 'purchases', count(*) FROM purchases UNION ALL SELECT 'shoppers', count(*) FROM shoppers UNION ALL SELECT 'customer', count(*) FROM customer
    UNION ALL SELECT 'orders', count(*) FROM orders UNION ALL SELECT 'lineitem', count(*) FROM lineitem UNION ALL SELECT 'part', count(*) FROM part
    UNION ALL SELECT 'supplier', count(*) FROM supplier UNION ALL SELECT 'nation', count(*) FROM nation UNION ALL SELECT 'region', count(*) FROM region
), held AS (
    SELECT DISTINCT t, c, trim(v, ' ') AS v FROM cells WHERE trim(v, ' ') <> ''
), counted AS (
    SELECT t, c, count(*) AS n FROM held GROUP BY t, c
), keys AS (
    SELECT t, c, n FROM counted JOIN sizes USING (t, n)
), matched AS (
    SELECT h.t, h.c, k.t AS kt, k.c AS kc, any_value(k.n) AS kn, count(*) AS m
    FROM held h JOIN held r ON r.v = h.v AND r.t <> h.t JOIN keys k ON k.t = r.t AND k.c = r.c GROUP BY ALL
)
SELECT m.t AS TableName, m.c AS ColumnName, kt AS KeyTable, kc AS KeyColumn, n AS DistinctValues, m AS MatchedValues, m / n * 100 AS MatchedPercent, m / kn * 100 AS UsedPercent
FROM matched m JOIN counted d ON d.t = m.t AND d.c = m.c WHERE 10 * m >= 9 * n AND 2 * m >= kn
