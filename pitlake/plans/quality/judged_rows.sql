-- Every raw row with its place among the copies of its key and the first rule it breaks alone.
WITH raw AS {{raw_rows}},
picked AS (
    SELECT *,
           cells[CASE entity WHEN 'clientes' THEN 10 WHEN 'estoque' THEN 4 ELSE 5 END] AS amount,
           cells[CASE entity WHEN 'pecas' THEN 6 WHEN 'ordens' THEN 8 END] AS price_or_entry,
           cells[CASE entity WHEN 'ordens' THEN 9 END] AS exit
    FROM raw
),
texts AS (SELECT unnest([amount, price_or_entry, exit]) AS text FROM picked),
parsed AS {{parsed_texts}}
SELECT entity, names, cells, cells[1] AS row_key,
       row_number() OVER (
           PARTITION BY entity, cells[1] ORDER BY list_transform(cells, lambda cell: coalesce(cell, ''))
       ) AS copy_no,
       CASE entity
           WHEN 'clientes' THEN CASE
               WHEN cells[2] IS NULL THEN 'null_name'
               WHEN (a.whole BETWEEN 1990 AND 2025) IS NOT TRUE THEN 'bad_year' END
           WHEN 'pecas' THEN CASE
               WHEN (a.number > 0) IS NOT TRUE THEN 'bad_cost'
               WHEN (b.number > 0) IS NOT TRUE THEN 'bad_price'
               WHEN b.number < a.number THEN 'price_below_cost' END
           WHEN 'ordens' THEN CASE
               WHEN cells[2] IS NULL THEN 'null_customer'
               WHEN (a.number > 0) IS NOT TRUE THEN 'bad_value'
               WHEN (c.day >= b.day) IS NOT TRUE THEN 'bad_dates' END
           ELSE CASE
               WHEN cells[2] IS NULL THEN 'null_spare'
               WHEN (a.whole > 0) IS NOT TRUE THEN 'bad_quantity' END
       END AS broken
FROM picked
LEFT JOIN parsed a ON a.text = amount
LEFT JOIN parsed b ON b.text = price_or_entry
LEFT JOIN parsed c ON c.text = exit
