WITH runs AS (
    SELECT ordem_id, status, min(place) AS first_place, min(enviado_em) AS valid_from, count(*) AS messages
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ordem_id ORDER BY enviado_em, envio_id) AS place,
               row_number() OVER (PARTITION BY ordem_id, status ORDER BY enviado_em, envio_id) AS nth
        FROM {{valid_messages}}
    )
    GROUP BY ordem_id, status, place - nth
)
SELECT ordem_id, row_number() OVER history::INTEGER AS run_no, status, valid_from,
       lead(valid_from) OVER history AS valid_to, messages
FROM runs
WINDOW history AS (PARTITION BY ordem_id ORDER BY first_place)
