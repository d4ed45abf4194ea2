WITH baskets AS (
    SELECT list_sort(list(DISTINCT servico)) AS items, count(*) OVER () AS everything
    FROM {{priced_orders}}
    WHERE concluded AND servico IS NOT NULL
    GROUP BY cliente_id, ano
),
occurrences AS (
    -- Each step extends the frequent sets found in a basket by one greater member.
    WITH RECURSIVE grown AS (
        SELECT []::VARCHAR[] AS members, items AS rest, everything FROM baskets
        UNION ALL
        SELECT * FROM (
            SELECT list_append(members, item) AS extended,
                   list_filter(rest, lambda other: other > item), everything
            FROM (SELECT *, unnest(rest) AS item FROM grown)
        )
        QUALIFY count(*) OVER (PARTITION BY extended) >= greatest(10, everything / 200)
    )
    SELECT * FROM grown
)
SELECT array_to_string(members, ' + ') AS services, len(members)::INTEGER AS bundle_size,
       count(*) AS baskets, count(*) / everything AS support
FROM occurrences
WHERE len(members) > 1
GROUP BY members, everything
