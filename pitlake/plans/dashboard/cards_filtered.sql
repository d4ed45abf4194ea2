WITH views (filter_set, first_day, last_day, mechanic, state) AS (
    VALUES ('period', DATE '2024-03-15', DATE '2025-03-14', NULL, NULL),
           ('since', DATE '2025-07-01', NULL, NULL, NULL),
           ('until', NULL, DATE '1999-12-31', NULL, NULL),
           ('mechanic', NULL, NULL, 'Zefirão Quintalvo', NULL),
           ('status', NULL, NULL, NULL, 'Cancelado'),
           ('all', DATE '2024-03-15', DATE '2025-03-14', 'Zefirão Quintalvo', 'Concluído')
),
counters AS (
    SELECT filter_set, count(ordem_id) AS total_ordens,
           count(*) FILTER (reads_concluded) AS concluded,
           sum(cents) FILTER (reads_concluded) AS cents
    FROM views LEFT JOIN {{priced_orders}}
      ON (first_day IS NULL OR data_entrada >= first_day)
     AND (last_day IS NULL OR data_entrada <= last_day)
     AND (mechanic IS NULL OR mecanico = mechanic)
     AND (state IS NULL OR status = state)
    GROUP BY filter_set
)
SELECT * EXCLUDE (total_ordens) FROM {{headline_figures}}
