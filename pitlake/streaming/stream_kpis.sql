WITH counters AS (
    SELECT if(grouping(mecanico) = 1, 'total', 'mechanic') AS scope, mecanico, count(*) AS total_ordens,
           count(*) FILTER (status ILIKE 'concl%') AS concluded,
           sum(round(valor_total * 100)::BIGINT) FILTER (status ILIKE 'concl%') AS cents
    FROM {{ordens_upsert}}
    GROUP BY ROLLUP (mecanico)
)
SELECT * FROM {{headline_figures}}
