-- The cleaned orders with exact amounts and both tests for being concluded.
SELECT *,
       round(valor_total * 100)::BIGINT AS cents,
       valor_servico::VARCHAR::DECIMAL(24, 9) AS exact_labour,
       valor_peca::VARCHAR::DECIMAL(24, 9) AS exact_spares,
       coalesce(status = 'Concluído', false) AS concluded,
       coalesce(status ILIKE 'concl%', false) AS reads_concluded
FROM {{clean_ordens}}
