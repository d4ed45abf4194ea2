-- Each delivered file with its data lines; these are null unless the header is right.
SELECT caminho, recebido_em, conteudo, entity, len(names) AS width,
       CASE WHEN all_lines[1] = header
            THEN list_filter(all_lines, lambda line: trim(line, ' ') <> '' AND line <> header)
       END AS lines
FROM (
    SELECT *, split_part(caminho, '/', 1) AS entity,
           string_split_regex(regexp_replace(conteudo, '^\x{FEFF}', ''), '\r?\n') AS all_lines
    FROM arquivos
)
LEFT JOIN {{raw_headers}} USING (entity)
