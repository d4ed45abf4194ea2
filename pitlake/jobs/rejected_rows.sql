SELECT entity, row_key,
       CASE WHEN row_key IS NULL THEN 'null_key' WHEN copy_no > 1 THEN 'duplicate_key' ELSE broken END
           AS reason
FROM {{judged_rows}}
WHERE reason IS NOT NULL
