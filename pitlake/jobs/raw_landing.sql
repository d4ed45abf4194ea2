SELECT entity, column_name, headers.column_no, count(cells.column_no) AS row_count,
       count(cells.column_no) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       coalesce(sum(length(value)), 0)::BIGINT AS total_chars,
       coalesce(max(length(value)), 0)::INTEGER AS max_chars
FROM (
    SELECT entity, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS column_no
    FROM {{raw_headers}}
) headers
LEFT JOIN {{raw_cells}} cells USING (entity, column_name)
GROUP BY entity, column_name, headers.column_no
