SELECT caminho, fields, len(fields) <> width AS malformed
FROM (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM (SELECT caminho, width, unnest(lines) AS line FROM {{delivered_files}})
)
