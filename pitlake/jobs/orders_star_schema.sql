WITH orders AS {{clean_ordens}},
customers AS {{clean_clientes}},
spares AS {{clean_pecas}},
members AS (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY value) AS number
    FROM (
        SELECT 'customer' AS kind, cliente_id AS value FROM orders
        UNION SELECT 'customer', cliente_id FROM customers
        UNION SELECT 'spare', peca_utilizada FROM orders
        UNION SELECT 'spare', peca_id FROM spares
        UNION SELECT 'mechanic', mecanico FROM orders
        UNION SELECT 'service', servico FROM orders
    )
    WHERE value IS NOT NULL
)
SELECT ordem_id, c.number AS customer_key, coalesce(p.number, 0) AS spare_key,
       coalesce(m.number, 0) AS mechanic_key, coalesce(s.number, 0) AS service_key,
       data_entrada, status, valor_total, estado, categoria
FROM orders
LEFT JOIN customers USING (cliente_id)
LEFT JOIN spares ON peca_id = peca_utilizada
LEFT JOIN members c ON c.kind = 'customer' AND c.value = orders.cliente_id
LEFT JOIN members p ON p.kind = 'spare' AND p.value = peca_utilizada
LEFT JOIN members m ON m.kind = 'mechanic' AND m.value = mecanico
LEFT JOIN members s ON s.kind = 'service' AND s.value = servico
