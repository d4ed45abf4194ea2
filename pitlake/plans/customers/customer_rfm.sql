WITH buyers AS (
    SELECT cliente_id, (max(max(data_entrada)) OVER () - max(data_entrada))::INTEGER AS recency_days,
           count(*) AS total_visitas, sum(cents) / 100 AS gasto_total
    FROM {{priced_orders}}
    WHERE concluded
    GROUP BY cliente_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY total_visitas) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY gasto_total) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
