SELECT 'clientes' AS entity, (SELECT count(*) FROM clientes) AS rows_read, count(*) AS rows_written,
       coalesce(sum(ano_veiculo), 0)::DOUBLE AS control_total
FROM {{clean_clientes}}
UNION ALL
SELECT 'pecas', (SELECT count(*) FROM pecas), count(*), coalesce(round(fsum(margem_pct), 2), 0)
FROM {{clean_pecas}}
UNION ALL
SELECT 'ordens', (SELECT count(*) FROM ordens), count(*), coalesce(sum(cents), 0) / 100
FROM {{priced_orders}}
UNION ALL
SELECT 'estoque', (SELECT count(*) FROM estoque), count(*), coalesce(sum(quantidade_signed), 0)
FROM {{clean_estoque}}
