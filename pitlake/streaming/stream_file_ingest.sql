WITH ordens AS (SELECT * EXCLUDE (caminho, malformed) FROM {{raw_csv_scan}})
SELECT * FROM {{clean_ordens}}
