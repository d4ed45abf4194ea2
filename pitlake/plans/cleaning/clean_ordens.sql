WITH candidates AS {{dedup_ordens}}
SELECT * FROM {{valid_orders}}
