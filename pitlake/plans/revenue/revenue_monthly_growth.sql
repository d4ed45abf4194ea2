WITH monthly AS (
    SELECT ano, mes, ano * 12 + mes AS n, sum(cents) AS cents
    FROM {{priced_orders}}
    WHERE concluded
    GROUP BY ano, mes
)
SELECT this.ano, this.mes, this.cents / 100 AS receita_total,
       sum(this.cents) OVER (PARTITION BY this.ano ORDER BY this.mes) / 100 AS year_to_date,
       this.cents / nullif(last_month.cents, 0) AS month_ratio,
       this.cents / nullif(last_year.cents, 0) AS year_ratio
FROM monthly this
LEFT JOIN monthly last_month ON last_month.n = this.n - 1
LEFT JOIN monthly last_year ON last_year.n = this.n - 12
