WITH counters AS (
    SELECT grouping(month_start) = 0 AS by_month, grouping(mecanico) = 0 AS by_mechanic,
           grouping(status) = 0 AS by_status, month_start, mecanico, status,
           count(*) AS total_ordens, count(*) FILTER (reads_concluded) AS concluded,
           sum(cents) FILTER (reads_concluded) AS cents
    FROM (SELECT *, make_date(ano, mes, 1) AS month_start FROM {{priced_orders}})
    GROUP BY CUBE (month_start, mecanico, status)
    HAVING count(*) > 0
)
SELECT * FROM {{headline_figures}}
