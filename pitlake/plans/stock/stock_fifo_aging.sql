WITH numbered AS (
    SELECT *, max(data) OVER () AS today,
           sum(if(quantidade_signed < 0, quantidade, 0)) OVER (PARTITION BY peca_id) AS all_issued,
           sum(quantidade) OVER (PARTITION BY peca_id, quantidade_signed > 0 ORDER BY data, mov_id)
               AS last_unit
    FROM {{clean_estoque}}
    WHERE data IS NOT NULL
)
SELECT receipt.mov_id, receipt.peca_id, receipt.data, receipt.quantidade,
       least(receipt.quantidade, greatest(receipt.last_unit - receipt.all_issued, 0))::BIGINT AS units_left,
       issue.data AS used_up_on,
       (coalesce(issue.data, receipt.today) - receipt.data)::INTEGER AS shelf_days
FROM (FROM numbered WHERE quantidade_signed > 0) receipt
ASOF LEFT JOIN (FROM numbered WHERE quantidade_signed < 0) issue
  ON issue.peca_id = receipt.peca_id AND receipt.last_unit <= issue.last_unit
