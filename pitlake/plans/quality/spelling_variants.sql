WITH counted AS (
    SELECT column_name, spelling, count(*) AS row_count
    FROM (
        UNPIVOT (SELECT mecanico, servico, status, pagamento FROM {{clean_ordens}})
        ON COLUMNS(*) INTO NAME column_name VALUE spelling
    )
    GROUP BY ALL
),
folded AS (
    SELECT *,
           trim(regexp_replace(upper(strip_accents(spelling)), '[^\pL\pN]+', ' ', 'g')) AS label
    FROM counted
)
SELECT column_name, spelling, row_count,
       first(spelling) OVER alike AS usual_spelling, first(row_count) OVER alike AS usual_rows
FROM folded
WHERE label <> ''
WINDOW alike AS (PARTITION BY column_name, label ORDER BY row_count DESC, spelling)
QUALIFY spelling <> usual_spelling
