WITH winners AS (
    SELECT * FROM {{recovered_lines}}
    QUALIFY row_number() OVER (
        PARTITION BY entity, cells[1]
        ORDER BY list_transform(cells, lambda cell: coalesce(cell, '')), recebido_em, caminho
    ) = 1
),
clientes AS (
    SELECT cells[1] AS cliente_id, cells[2] AS nome, cells[3] AS cpf, cells[4] AS telefone,
           cells[5] AS email, cells[6] AS cidade, cells[7] AS estado, cells[8] AS marca_veiculo,
           cells[9] AS modelo_veiculo, cells[10] AS ano_veiculo, cells[11] AS placa,
           cells[12] AS data_cadastro
    FROM winners WHERE entity = 'clientes'
),
pecas AS (
    SELECT cells[1] AS peca_id, cells[2] AS nome, cells[3] AS categoria, cells[4] AS fornecedor,
           cells[5] AS preco_custo, cells[6] AS preco_venda, cells[7] AS estoque_atual
    FROM winners WHERE entity = 'pecas'
),
ordens AS (
    SELECT cells[1] AS ordem_id, cells[2] AS cliente_id, cells[3] AS mecanico, cells[4] AS servico,
           cells[5] AS valor_servico, cells[6] AS peca_utilizada, cells[7] AS valor_peca,
           cells[8] AS data_entrada, cells[9] AS data_saida, cells[10] AS status,
           cells[11] AS pagamento
    FROM winners WHERE entity = 'ordens'
),
estoque AS (
    SELECT cells[1] AS mov_id, cells[2] AS peca_id, cells[3] AS tipo, cells[4] AS quantidade,
           cells[5] AS fornecedor, cells[6] AS data, cells[7] AS responsavel
    FROM winners WHERE entity = 'estoque'
),
written (entity, row_key, second_value, control_value) AS (
    SELECT 'clientes', cliente_id, nome, ano_veiculo FROM {{clean_clientes}}
    UNION ALL SELECT 'pecas', peca_id, nome, margem_pct FROM {{clean_pecas}}
    UNION ALL SELECT 'ordens', ordem_id, cliente_id, valor_total FROM {{clean_ordens}}
    UNION ALL SELECT 'estoque', mov_id, peca_id, quantidade_signed FROM {{clean_estoque}}
)
SELECT written.*, caminho
FROM written JOIN winners ON winners.entity = written.entity AND cells[1] = row_key
