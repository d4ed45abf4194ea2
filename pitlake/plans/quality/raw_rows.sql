-- The rows of the four raw tables as lists of column names and cells, with empty text as null.
SELECT entity, names, list_transform(cells, lambda cell: nullif(cell, '')) AS cells
FROM (
    SELECT 'clientes' AS entity, [*COLUMNS(*)] AS cells FROM clientes
    UNION ALL SELECT 'pecas', [*COLUMNS(*)] FROM pecas
    UNION ALL SELECT 'ordens', [*COLUMNS(*)] FROM ordens
    UNION ALL SELECT 'estoque', [*COLUMNS(*)] FROM estoque
)
JOIN {{raw_headers}} USING (entity)
