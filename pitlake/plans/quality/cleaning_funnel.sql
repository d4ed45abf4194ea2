WITH rules AS (
    SELECT entity, unnest(reasons) AS reason, generate_subscripts(reasons, 1)::INTEGER AS rule_no
    FROM (
        SELECT entity, ['null_key', 'duplicate_key'] || own AS reasons
        FROM (VALUES ('clientes', ['null_name', 'bad_year']),
                     ('pecas', ['bad_cost', 'bad_price', 'price_below_cost']),
                     ('ordens', ['null_customer', 'bad_value', 'bad_dates']),
                     ('estoque', ['null_spare', 'bad_quantity'])) own_rules (entity, own)
    )
),
sizes AS (SELECT entity, count(*) AS size FROM {{raw_rows}} GROUP BY entity),
drops AS (SELECT entity, reason, count(*) AS n FROM {{rejected_rows}} GROUP BY ALL),
steps AS (
    SELECT entity, rule_no, reason, coalesce(n, 0) AS rows_dropped,
           (coalesce(size, 0) - sum(coalesce(n, 0)) OVER (PARTITION BY entity ORDER BY rule_no))::BIGINT
               AS rows_out
    FROM rules LEFT JOIN sizes USING (entity) LEFT JOIN drops USING (entity, reason)
)
SELECT entity, rule_no, reason, rows_out + rows_dropped AS rows_in, rows_dropped, rows_out FROM steps
