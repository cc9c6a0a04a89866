-- Reference result of model_reply_failure_rates, in DuckDB SQL over the input tables.
WITH trimmed AS (
    SELECT *, regexp_replace(reply, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS t FROM model_replies
),
checked AS (
    SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS ok FROM trimmed
),
parsed AS (
    SELECT reply_id, link, model, replied_at, reply IS NULL AS null_reply, ok,
           CASE WHEN ok THEN json_extract_string(t, '$."price"') END AS price,
           CASE WHEN ok THEN json_extract_string(t, '$."address"') END AS address,
           CASE WHEN ok THEN json_extract_string(t, '$."bedrooms"') END AS bedrooms,
           CASE WHEN ok THEN json_extract_string(t, '$."bathrooms"') END AS bathrooms,
           CASE WHEN ok THEN json_extract_string(t, '$."tenure"') END AS tenure,
           CASE WHEN ok THEN json_extract_string(t, '$."EPC Rating"') END AS epc_rating
    FROM checked
)
SELECT model, CAST(timezone('UTC', replied_at) AS DATE) AS day, count(*) AS replies,
       count(*) FILTER (WHERE NOT ok) AS failed, count(*) FILTER (WHERE null_reply) AS null_replies,
       count(*) FILTER (WHERE NOT ok) / count(*) AS failure_rate
FROM parsed GROUP BY 1, 2
