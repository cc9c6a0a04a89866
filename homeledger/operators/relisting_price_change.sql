-- Reference result of relisting_price_change, in DuckDB SQL over the input tables.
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
first_seen AS (SELECT link, min("timestamp") AS first_seen FROM accepted GROUP BY link),
keyed AS (
    SELECT lower(trim(regexp_replace(l.address, '[\s\v\x{85}\p{Z}]+', ' ', 'g'))) AS address_key, l.link, f.first_seen,
           CASE WHEN regexp_full_match(l.price, '[0-9]{1,18}') THEN CAST(l.price AS BIGINT) END AS pv
    FROM latest l JOIN first_seen f ON l.link = f.link
    WHERE l.address IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY address_key ORDER BY first_seen, link) AS up,
              row_number() OVER (PARTITION BY address_key ORDER BY first_seen DESC, link DESC) AS down,
              count(*) OVER (PARTITION BY address_key) AS links
    FROM keyed WHERE address_key <> ''
)
SELECT e.address_key, e.links, e.link AS earlier_link, e.first_seen AS earlier_first_seen, e.pv AS earlier_price_value,
       l.link AS later_link, l.first_seen AS later_first_seen, l.pv AS later_price_value,
       l.pv - e.pv AS price_change,
       CASE WHEN e.pv > 0 THEN 100.0 * (l.pv - e.pv) / e.pv END AS change_pct
FROM ranked e JOIN ranked l ON e.address_key = l.address_key AND l.down = 1
WHERE e.up = 1 AND e.links >= 2
