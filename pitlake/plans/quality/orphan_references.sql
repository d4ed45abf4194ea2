WITH valid_ordens AS {{clean_ordens}},
mentions AS (
    SELECT 'ordens.cliente_id' AS relation, 'clientes' AS entity, cliente_id AS id FROM valid_ordens
    UNION ALL SELECT 'ordens.peca_utilizada', 'pecas', peca_utilizada FROM valid_ordens
    UNION ALL SELECT 'estoque.peca_id', 'pecas', peca_id FROM {{clean_estoque}}
),
kept AS (
    SELECT 'clientes' AS entity, cliente_id AS id FROM {{clean_clientes}}
    UNION ALL SELECT 'pecas', peca_id FROM {{clean_pecas}}
),
delivered AS (SELECT DISTINCT entity, cells[1] AS id, 'rejected' AS cause FROM {{raw_rows}})
SELECT relation, id AS missing_id, count(*) AS referring_rows, coalesce(cause, 'unknown') AS cause
FROM mentions ANTI JOIN kept USING (entity, id) LEFT JOIN delivered USING (entity, id)
WHERE id IS NOT NULL
GROUP BY ALL
