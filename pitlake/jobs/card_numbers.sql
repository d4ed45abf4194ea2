-- Every number on the dashboard, over the raw table ordens.
WITH lines AS (
    SELECT 'card_kpis' AS card, 1 AS line_no, NULL AS label,
           MAP {'ordens_concluidas': ordens_concluidas, 'taxa_conclusao': taxa_conclusao,
                'receita_concluida': receita_concluida, 'ticket_medio': ticket_medio} AS numbers
    FROM {{card_kpis}}
    UNION ALL
    SELECT 'card_receita_mensal', row_number() OVER (ORDER BY ano, mes), printf('%04d-%02d', ano, mes),
           MAP {'receita_total': receita_total, 'total_ordens': total_ordens, 'ticket_medio': ticket_medio}
    FROM {{card_receita_mensal}}
    UNION ALL
    SELECT 'card_composicao_mensal', row_number() OVER (ORDER BY ano, mes), printf('%04d-%02d', ano, mes),
           MAP {'receita_servicos': receita_servicos, 'receita_pecas': receita_pecas}
    FROM {{card_composicao_mensal}}
    UNION ALL
    SELECT 'card_receita_por_servico',
           row_number() OVER (ORDER BY receita_total DESC, servico NULLS FIRST), servico,
           MAP {'receita_total': receita_total, 'total_ordens': total_ordens, 'ticket_medio': ticket_medio}
    FROM {{card_receita_por_servico}}
    UNION ALL
    SELECT 'card_top_mecanicos',
           row_number() OVER (ORDER BY receita_total DESC, mecanico NULLS FIRST), mecanico,
           MAP {'receita_total': receita_total, 'total_ordens': total_ordens, 'ticket_medio': ticket_medio}
    FROM {{card_top_mecanicos}}
    UNION ALL
    SELECT 'card_formas_pagamento',
           row_number() OVER (ORDER BY total_ordens DESC, pagamento NULLS FIRST), pagamento,
           MAP {'receita_total': receita_total, 'total_ordens': total_ordens}
    FROM {{card_formas_pagamento}}
    UNION ALL
    SELECT 'card_clientes_recorrentes',
           row_number() OVER (ORDER BY total_visitas DESC, gasto_total DESC, cliente_id), cliente_id,
           MAP {'total_visitas': total_visitas, 'gasto_total': gasto_total}
    FROM {{card_clientes_recorrentes}}
    UNION ALL
    SELECT 'card_pecas_mais_utilizadas',
           row_number() OVER (ORDER BY total_uso DESC, receita_pecas DESC NULLS LAST, peca), peca,
           MAP {'total_uso': total_uso, 'receita_pecas': receita_pecas}
    FROM {{card_pecas_mais_utilizadas}}
)
SELECT card, line_no::INTEGER AS line_no, label, unnest(map_keys(numbers)) AS measure,
       unnest(map_values(numbers)) AS amount
FROM lines
