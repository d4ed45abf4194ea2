WITH chosen AS {{dedup_estoque}},
texts AS (SELECT unnest([quantidade, data]) AS text FROM chosen),
parsed AS {{parsed_texts}}
SELECT chosen.* REPLACE (trim(tipo, ' ') AS tipo, units.whole AS quantidade, moved.day AS data),
       if(trim(chosen.tipo, ' ') = 'Saída', -units.whole, units.whole) AS quantidade_signed,
       year(moved.day)::INTEGER AS ano,
       month(moved.day)::INTEGER AS mes
FROM chosen
JOIN parsed units ON units.text = chosen.quantidade
LEFT JOIN parsed moved ON moved.text = chosen.data
WHERE peca_id IS NOT NULL AND units.whole > 0
