WITH priced AS (SELECT * FROM {{priced_orders}} WHERE servico IS NOT NULL),
quartiles AS (
    SELECT servico, ano, list_sort(list(exact_labour))[(count(*) + 3) // 4] AS low,
           list_sort(list(exact_labour))[(3 * count(*) + 3) // 4] AS high
    FROM priced
    GROUP BY servico, ano
)
SELECT ordem_id, servico, ano, valor_servico, low::DOUBLE AS q1, high::DOUBLE AS q3,
       if(exact_labour > 3 * high, 'high', 'low') AS side
FROM priced JOIN quartiles USING (servico, ano)
WHERE exact_labour > 3 * high OR 3 * exact_labour < low
