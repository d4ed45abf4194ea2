SELECT result, line_no::INTEGER AS line_no, nullif(label, '') AS label, volume, amount
FROM (
    SELECT 'receita_por_servico', row_number() OVER (ORDER BY receita_total DESC, servico NULLS FIRST),
           servico, total_ordens, receita_total
    FROM {{receita_por_servico}}
    UNION ALL
    SELECT 'receita_mensal', row_number() OVER (ORDER BY ano, mes),
           printf('%04d-%02d', ano, mes), total_ordens, receita_total
    FROM {{receita_mensal}}
    UNION ALL
    SELECT 'top_mecanicos', row_number() OVER (ORDER BY receita_total DESC, mecanico NULLS FIRST),
           mecanico, total_ordens, receita_total
    FROM {{top_mecanicos}}
    UNION ALL
    SELECT 'clientes_recorrentes',
           row_number() OVER (ORDER BY total_visitas DESC, gasto_total DESC, cliente_id),
           cliente_id, total_visitas, gasto_total
    FROM {{clientes_recorrentes}}
    UNION ALL
    SELECT 'pecas_mais_utilizadas',
           row_number() OVER (ORDER BY total_uso DESC, receita_pecas DESC NULLS LAST, peca_id),
           peca_utilizada, total_uso, receita_pecas
    FROM {{pecas_mais_utilizadas}}
    UNION ALL
    SELECT 'formas_pagamento', row_number() OVER (ORDER BY total_ordens DESC, pagamento NULLS FIRST),
           pagamento, total_ordens, receita_total
    FROM {{formas_pagamento}}
) lines (result, line_no, label, volume, amount)
