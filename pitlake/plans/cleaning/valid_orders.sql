-- The rows of candidates that are valid orders, typed; further columns pass through.
WITH texts AS (
    SELECT unnest([valor_servico, valor_peca, data_entrada, data_saida]) AS text FROM candidates
),
parsed AS (SELECT *, try_cast(number::VARCHAR AS DECIMAL(24, 9)) AS exact FROM {{parsed_texts}})
SELECT candidates.* REPLACE (
           trim(servico, ' ') AS servico, trim(status, ' ') AS status,
           trim(pagamento, ' ') AS pagamento,
           labour.number AS valor_servico, spares.number AS valor_peca,
           came.day AS data_entrada, went.day AS data_saida
       ),
       round(labour.exact + coalesce(spares.exact, 0), 2)::DOUBLE AS valor_total,
       (went.day - came.day)::INTEGER AS dias_servico,
       year(came.day)::INTEGER AS ano,
       month(came.day)::INTEGER AS mes
FROM candidates
JOIN parsed labour ON labour.text = candidates.valor_servico
LEFT JOIN parsed spares ON spares.text = candidates.valor_peca
JOIN parsed came ON came.text = candidates.data_entrada
JOIN parsed went ON went.text = candidates.data_saida
WHERE ordem_id IS NOT NULL AND cliente_id IS NOT NULL AND labour.number > 0
  AND went.day - came.day >= 0
