-- One row per cell of the four raw tables, with empty text as null.
SELECT entity, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS column_no,
       unnest(cells) AS value
FROM {{raw_rows}}
