-- Reference result of price_change_summary, in DuckDB SQL over the input tables.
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
valued AS (SELECT link, "timestamp", "partition", "offset", price, CASE WHEN regexp_full_match(price, '[0-9]{1,18}') THEN CAST(price AS BIGINT) END AS pv FROM accepted),
ordered AS (
    SELECT *, lag(price) OVER w AS prev_price, row_number() OVER w AS rn
    FROM valued WINDOW w AS (PARTITION BY link ORDER BY "timestamp", "partition", "offset")
),
per_link AS (
    SELECT link,
           arg_min(pv, ("timestamp", "partition", "offset")) FILTER (WHERE pv IS NOT NULL) AS first_price_value,
           count(*) FILTER (WHERE rn > 1 AND price IS DISTINCT FROM prev_price) AS price_changes
    FROM ordered GROUP BY link
),
current AS (SELECT link, CASE WHEN regexp_full_match(price, '[0-9]{1,18}') THEN CAST(price AS BIGINT) END AS current_price_value FROM latest)
SELECT p.link, p.first_price_value, c.current_price_value, p.price_changes,
       CASE WHEN p.first_price_value > 0
            THEN 100.0 * (c.current_price_value - p.first_price_value) / p.first_price_value END AS change_pct
FROM per_link p JOIN current c ON p.link = c.link
WHERE p.first_price_value IS NOT NULL
