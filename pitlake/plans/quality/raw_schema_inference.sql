WITH texts AS (SELECT entity, column_name, trim(value, ' ') AS text FROM {{raw_cells}}),
classed AS (
    SELECT entity, column_name, CASE
        WHEN text IS NULL THEN 'null'
        WHEN regexp_full_match(text, '[+-]?\d+') AND whole IS NOT NULL THEN 'int'
        WHEN regexp_full_match(text, '[0-9eE.+-]+') AND number IS NOT NULL THEN 'double'
        WHEN regexp_matches(text, '^\d+-\d+-\d+([ T]|$)') AND day IS NOT NULL THEN 'date'
        ELSE 'text' END AS class
    FROM texts LEFT JOIN {{parsed_texts}} USING (text)
)
SELECT entity, column_name,
       count(*) FILTER (class = 'null') AS null_values,
       count(*) FILTER (class = 'int') AS int_values,
       count(*) FILTER (class = 'double') AS double_values,
       count(*) FILTER (class = 'date') AS date_values,
       count(*) FILTER (class = 'text') AS text_values,
       CASE string_agg(DISTINCT nullif(class, 'null'), ',' ORDER BY nullif(class, 'null'))
           WHEN 'int' THEN 'int' WHEN 'double' THEN 'double' WHEN 'double,int' THEN 'double'
           WHEN 'date' THEN 'date' ELSE 'string' END AS inferred_type
FROM (SELECT entity, unnest(names) AS column_name FROM {{raw_headers}})
LEFT JOIN classed USING (entity, column_name)
GROUP BY entity, column_name
