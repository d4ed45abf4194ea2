SELECT *
FROM (SELECT nullif(COLUMNS(*), '') FROM clientes)
WHERE cliente_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cliente_id
    ORDER BY nome NULLS FIRST, cpf NULLS FIRST, telefone NULLS FIRST, email NULLS FIRST,
             cidade NULLS FIRST, estado NULLS FIRST, marca_veiculo NULLS FIRST,
             modelo_veiculo NULLS FIRST, ano_veiculo NULLS FIRST, placa NULLS FIRST,
             data_cadastro NULLS FIRST
) = 1
