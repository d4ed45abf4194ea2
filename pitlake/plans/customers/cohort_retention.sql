WITH visits AS (
    SELECT *, min(make_date(ano, mes, 1)) OVER (PARTITION BY cliente_id) AS cohort_month
    FROM {{priced_orders}}
    WHERE concluded
),
cohorts AS (SELECT cohort_month, count(DISTINCT cliente_id) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, data_entrada)::INTEGER AS months_since,
       cohort_size, count(DISTINCT cliente_id) AS active_customers,
       count(DISTINCT cliente_id) / cohort_size AS retention, sum(cents) / 100 AS receita_total
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
