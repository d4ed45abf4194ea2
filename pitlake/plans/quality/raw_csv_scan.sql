SELECT caminho, fields[1] AS ordem_id, fields[2] AS cliente_id, fields[3] AS mecanico,
       fields[4] AS servico, fields[5] AS valor_servico, fields[6] AS peca_utilizada,
       fields[7] AS valor_peca, fields[8] AS data_entrada, fields[9] AS data_saida,
       fields[10] AS status, fields[11] AS pagamento, malformed
FROM {{delivered_lines}}
WHERE starts_with(caminho, 'ordens/')
