WITH counters AS (
    SELECT count(*) AS total_ordens, count(*) FILTER (reads_concluded) AS concluded,
           sum(cents) FILTER (reads_concluded) AS cents
    FROM {{priced_orders}}
)
SELECT * EXCLUDE (total_ordens) FROM {{headline_figures}}
