WITH repeated AS (
    SELECT entity, names, row_key, count(*) AS copies, list(DISTINCT cells) AS variants,
           bool_or(copy_no = 1 AND broken IS NOT NULL) AND bool_or(broken IS NULL) AS good_copy_lost
    FROM {{judged_rows}}
    WHERE row_key IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT entity, row_key, copies, len(variants) AS versions,
       coalesce(array_to_string(list_filter(names, lambda name, place: len(list_filter(
           variants, lambda cells: cells[place] IS DISTINCT FROM variants[1][place]
       )) > 0), ','), '') AS differing_columns,
       good_copy_lost
FROM repeated
