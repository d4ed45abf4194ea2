WITH earners AS (
    SELECT peca_utilizada AS peca_id, round(sum(exact_spares), 2) AS revenue
    FROM {{priced_orders}}
    WHERE concluded AND peca_utilizada IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(revenue) OVER ranking AS so_far,
           sum(revenue) OVER () AS overall
    FROM earners
    WINDOW ranking AS (ORDER BY revenue DESC, peca_id)
)
SELECT peca_id, revenue::DOUBLE AS receita_pecas, place, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN so_far - revenue < 0.8 * overall THEN 'A'
            WHEN so_far - revenue < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
