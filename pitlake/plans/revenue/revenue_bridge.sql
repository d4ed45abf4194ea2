WITH yearly AS (
    SELECT servico, ano, count(*) AS n, sum(cents) AS cents
    FROM {{priced_orders}}
    WHERE concluded
    GROUP BY ALL
),
compared AS (
    SELECT coalesce(this.servico, prior.servico) AS servico,
           coalesce(this.ano, prior.ano + 1) AS ano,
           coalesce(prior.cents, 0) AS was,
           coalesce(this.cents, 0) AS became,
           CASE WHEN this.n IS NULL THEN -prior.cents
                WHEN prior.n IS NULL THEN this.cents
                ELSE (this.n - prior.n) * prior.cents / prior.n END AS volume
    FROM yearly this
    FULL JOIN yearly prior
        ON prior.servico IS NOT DISTINCT FROM this.servico AND prior.ano = this.ano - 1
)
SELECT servico, ano, was / 100 AS previous_revenue, volume / 100 AS volume_effect,
       (became - was - volume) / 100 AS price_effect, became / 100 AS receita_total
FROM compared
WHERE ano IN (SELECT ano FROM yearly) AND ano - 1 IN (SELECT ano FROM yearly)
