-- Reference result of model_rule_agreement, in DuckDB SQL over the input tables.
WITH decoded AS (
    SELECT topic, "partition", "offset", "timestamp", value,
           CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS payload
    FROM listing_messages
),
typed AS (
    SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object
    FROM decoded
),
raw_fields AS (
    SELECT topic, "partition", "offset", "timestamp", value, payload, is_object,
        CASE WHEN is_object THEN json_extract_string(payload, '$."address"') END AS address,
        CASE WHEN is_object THEN json_extract_string(payload, '$."description"') END AS description,
        CASE WHEN is_object THEN json_extract_string(payload, '$."link"') END AS link,
        CASE WHEN is_object AND json_type(payload, '$.pictures') = 'ARRAY' THEN CAST(json_extract(payload, '$.pictures') AS VARCHAR[]) END AS pictures,
        CASE WHEN is_object THEN json_extract_string(payload, '$."price"') END AS price,
        CASE WHEN is_object THEN json_extract_string(payload, '$."bedrooms"') END AS bedrooms,
        CASE WHEN is_object THEN json_extract_string(payload, '$."bathrooms"') END AS bathrooms,
        CASE WHEN is_object THEN json_extract_string(payload, '$."receptions"') END AS receptions,
        CASE WHEN is_object THEN json_extract_string(payload, '$."tenure"') END AS tenure,
        CASE WHEN is_object THEN json_extract_string(payload, '$."time_remaining_on_lease"') END AS time_remaining_on_lease,
        CASE WHEN is_object THEN json_extract_string(payload, '$."service_charge"') END AS service_charge,
        CASE WHEN is_object THEN json_extract_string(payload, '$."Council tax band"') END AS council_tax_band,
        CASE WHEN is_object THEN json_extract_string(payload, '$."Ground rent"') END AS ground_rent,
        CASE WHEN is_object THEN json_extract_string(payload, '$."Ground rent review"') END AS ground_rent_review
    FROM typed
),
classified AS (
    SELECT * REPLACE (
            regexp_replace(price, '[^0-9]', '', 'g') AS price,
            CASE WHEN contains(tenure, 'Freehold') THEN 'Freehold' ELSE tenure END AS tenure),
        CASE WHEN NOT is_object THEN 'malformed_json'
             WHEN link IS NULL OR link = '' THEN 'missing_link' END AS reason
    FROM raw_fields
),
accepted AS (
    SELECT * FROM classified WHERE reason IS NULL
),
latest AS (
    SELECT link, "partition", "offset", "timestamp", address, description, pictures, price, bedrooms, bathrooms, receptions, tenure, time_remaining_on_lease, service_charge, council_tax_band, ground_rent, ground_rent_review
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
),
trimmed AS (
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
),
pairs AS (
    SELECT p.model, 'price' AS field, regexp_replace(p.price, '[^0-9]', '', 'g') AS m, l.price AS r FROM parsed p JOIN latest l ON p.link = l.link WHERE p.ok
    UNION ALL
    SELECT p.model, 'bedrooms' AS field, p.bedrooms AS m, l.bedrooms AS r FROM parsed p JOIN latest l ON p.link = l.link WHERE p.ok
    UNION ALL
    SELECT p.model, 'bathrooms' AS field, p.bathrooms AS m, l.bathrooms AS r FROM parsed p JOIN latest l ON p.link = l.link WHERE p.ok
    UNION ALL
    SELECT p.model, 'tenure' AS field, lower(regexp_replace(p.tenure, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS m, lower(regexp_replace(l.tenure, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS r FROM parsed p JOIN latest l ON p.link = l.link WHERE p.ok
),
counted AS (
    SELECT model, field, count(*) FILTER (WHERE m IS NOT NULL AND r IS NOT NULL AND m <> '' AND r <> '') AS compared,
           count(*) FILTER (WHERE m IS NOT NULL AND r IS NOT NULL AND m <> '' AND r <> '' AND m = r) AS agreed
    FROM pairs GROUP BY model, field
)
SELECT model, field, compared, agreed, CASE WHEN compared > 0 THEN agreed / compared END AS agreement FROM counted
