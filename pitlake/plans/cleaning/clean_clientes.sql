WITH chosen AS {{dedup_clientes}},
texts AS (SELECT unnest([ano_veiculo, data_cadastro]) AS text FROM chosen),
parsed AS {{parsed_texts}}
SELECT chosen.* REPLACE (
    upper(trim(nome, ' ')) AS nome,
    array_to_string(list_transform(
        string_split(trim(cidade, ' '), ' '), lambda word: upper(word[1]) || lower(word[2:])
    ), ' ') AS cidade,
    upper(trim(estado, ' ')) AS estado,
    built.whole AS ano_veiculo,
    registered.day AS data_cadastro
)
FROM chosen
JOIN parsed built ON built.text = chosen.ano_veiculo
LEFT JOIN parsed registered ON registered.text = chosen.data_cadastro
WHERE chosen.nome IS NOT NULL AND built.whole BETWEEN 1990 AND 2025
