WITH RECURSIVE records AS {{clean_clientes}},
details AS (
    SELECT cliente_id, kind, detail
    FROM (
        SELECT cliente_id, unnest(['cpf', 'telefone', 'email']) AS kind,
               unnest([
                   regexp_replace(cpf, '[^0-9]', '', 'g'),
                   regexp_replace(telefone, '[^0-9]', '', 'g'),
                   lower(trim(email, ' '))
               ]) AS detail
        FROM records
    )
    WHERE regexp_matches(detail, CASE kind WHEN 'email' THEN '@' ELSE '[1-9]' END)
),
links AS (
    SELECT DISTINCT one.cliente_id AS near, other.cliente_id AS far
    FROM details one JOIN details other USING (kind, detail)
),
reachable(cliente_id, member) AS (
    SELECT cliente_id, cliente_id FROM records
    UNION
    SELECT cliente_id, far FROM reachable JOIN links ON near = member
)
SELECT cliente_id, min(member) AS person_id, count(*) AS group_size
FROM reachable
GROUP BY cliente_id
