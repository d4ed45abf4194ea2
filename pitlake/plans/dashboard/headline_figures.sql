-- The four headline figures of each row of counters(..., total_ordens, concluded, cents).
SELECT * EXCLUDE (concluded, cents),
       concluded AS ordens_concluidas,
       round(10000 * concluded / nullif(total_ordens, 0)) / 100 AS taxa_conclusao,
       cents / 100 AS receita_concluida,
       round(cents / concluded) / 100 AS ticket_medio
FROM counters
