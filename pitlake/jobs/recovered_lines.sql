-- The data lines of every delivered file whose layout can be told, in the order of their entity.
WITH files AS (
    SELECT *, split_part(caminho, '/', 1) AS entity,
           string_split_regex(regexp_replace(conteudo, '^\x{FEFF}', ''), '\r?\n') AS all_lines
    FROM arquivos
),
lines AS (
    SELECT caminho, recebido_em, entity, line, line = all_lines[1] AS is_first,
           if(all_lines[1] LIKE '%;%' AND all_lines[1] NOT LIKE '%,%', ';', ',') AS mark,
           list_transform(
               regexp_extract_all(line || mark, replace('("(?:[^"]|"")*"|[^,]*),', ',', mark), 1),
               lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
           ) AS fields
    FROM (SELECT * EXCLUDE (conteudo), unnest(all_lines) AS line FROM files)
),
layouts AS (
    SELECT DISTINCT caminho, names, fields AS heading,
           list_sort(list_filter(fields, lambda field: list_contains(names, field))) AS named
    FROM lines JOIN {{raw_headers}} USING (entity)
    WHERE is_first
)
SELECT caminho, recebido_em, entity, list_transform(
    names, lambda name, nth: fields[if(named = [], nth, list_position(heading, name))]
) AS cells
FROM lines JOIN layouts USING (caminho)
WHERE trim(line, ' ') <> ''
  AND if(named = [], len(heading) = len(names), named = list_sort(names) AND NOT is_first)
