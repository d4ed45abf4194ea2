WITH weekly AS (
    SELECT servico, date_trunc('week', data_entrada)::DATE AS week_start, count(*) AS total_ordens,
           sum(cents) AS cents
    FROM {{priced_orders}}
    WHERE concluded
    GROUP BY ALL
)
SELECT this.servico, this.week_start, this.total_ordens, this.cents / 100 AS receita_total,
       coalesce(previous.cents, 0) / 100 AS previous_revenue,
       this.cents / nullif(sum(this.cents) OVER (PARTITION BY this.week_start), 0) AS week_share
FROM weekly this
LEFT JOIN weekly previous
  ON previous.servico IS NOT DISTINCT FROM this.servico AND previous.week_start = this.week_start - 7
