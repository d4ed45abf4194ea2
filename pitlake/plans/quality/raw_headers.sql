SELECT entity, header, string_split(header, ',') AS names
FROM (
    VALUES ('clientes', 'cliente_id,nome,cpf,telefone,email,cidade,estado,'
                || 'marca_veiculo,modelo_veiculo,ano_veiculo,placa,data_cadastro'),
           ('pecas', 'peca_id,nome,categoria,fornecedor,preco_custo,preco_venda,estoque_atual'),
           ('ordens', 'ordem_id,cliente_id,mecanico,servico,valor_servico,peca_utilizada,valor_peca,'
                || 'data_entrada,data_saida,status,pagamento'),
           ('estoque', 'mov_id,peca_id,tipo,quantidade,fornecedor,data,responsavel')
) headers (entity, header)
