-- Every value of texts(text), read as a number, a whole number and a date.
SELECT text,
       CASE WHEN isfinite(value) THEN value END AS number,
       try_cast(trunc(value) AS INTEGER) AS whole,
       CASE WHEN year(day) > 0 THEN day END AS day
FROM (
    SELECT text,
           try_cast(regexp_extract(bare, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS value,
           try_strptime(
               rtrim(regexp_extract(bare, '^\d{4}(-\d\d?-\d\d?([ T]|$)|(-\d\d?)?$)'), ' T'),
               ['%Y-%m-%d', '%Y-%m', '%Y']
           )::DATE AS day
    FROM (SELECT DISTINCT text, regexp_replace(text, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare FROM texts)
)
