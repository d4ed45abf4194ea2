WITH active AS (
    SELECT cliente_id FROM {{clean_ordens}} WHERE data_entrada >= '2024-01-01'
    UNION
    SELECT cliente_id
    FROM {{dedup_clientes}}
    JOIN (WITH texts AS (SELECT data_cadastro AS text FROM clientes) FROM {{parsed_texts}})
      ON text = data_cadastro
    WHERE day >= '2024-01-01'
),
stored AS (
    SELECT 'raw' AS layer, * FROM (SELECT nullif(COLUMNS(*), '') FROM clientes)
    WHERE cliente_id IS NULL OR cliente_id IN (FROM active)
    UNION ALL BY NAME
    SELECT 'raw' AS layer, * FROM {{dedup_clientes}} WHERE cliente_id NOT IN (FROM active)
    UNION ALL BY NAME
    SELECT 'processed' AS layer, * FROM {{clean_clientes}}
    UNION ALL BY NAME
    SELECT 'results' AS layer, * FROM {{clientes_recorrentes}}
)
SELECT layer, cliente_id, if(stays OR nome IS NULL, nullif(nome, ''), 'ANONIMIZADO') AS nome,
       if(stays, cpf, NULL) AS cpf, if(stays, telefone, NULL) AS telefone,
       if(stays, email, NULL) AS email, if(stays, placa, NULL) AS placa
FROM (SELECT *, coalesce(cliente_id IN (FROM active), false) AS stays FROM stored)
