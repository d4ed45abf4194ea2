WITH ranked AS (
    SELECT mecanico, ano, mes, count(*) AS total_ordens,
           count(*) FILTER (reads_concluded) AS ordens_concluidas,
           4 * count(*) FILTER (reads_concluded) > 3 * count(*) AS healthy,
           sum(if(reads_concluded, cents, 0)) / 100 AS receita_concluida,
           rank() OVER (
               PARTITION BY ano, mes ORDER BY sum(if(reads_concluded, cents, 0)) DESC
           )::INTEGER AS revenue_rank
    FROM {{priced_orders}}
    WHERE mecanico IS NOT NULL
    GROUP BY mecanico, ano, mes
)
SELECT this.*, previous.revenue_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked previous
  ON previous.mecanico = this.mecanico AND previous.ano * 12 + previous.mes = this.ano * 12 + this.mes - 1
