WITH passing AS (
    SELECT * FROM ordens
    WHERE ordem_id IN (
        SELECT ordem_id FROM {{clean_ordens}}
        WHERE data_entrada BETWEEN '2024-01-01' AND '2025-06-30'
          AND mecanico = 'Zefirão Quintalvo' AND status = 'Concluído'
    )
)
SELECT 'none' AS filter_set, * FROM {{card_numbers}}
UNION ALL
SELECT 'all', * FROM (WITH ordens AS (FROM passing) FROM {{card_numbers}})
