-- Reference result of area_bedroom_price_ladder, in DuckDB SQL over the input tables.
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
areas AS (
    SELECT url, search_location AS area FROM listing_pages
    WHERE kind = 'detail' AND search_location IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
),
located AS (SELECT l.*, a.area FROM latest l LEFT JOIN areas a ON l.link = a.url),
priced AS (
    SELECT area, CAST(bedrooms AS INTEGER) AS bedrooms, CAST(price AS BIGINT) AS pv
    FROM located
    WHERE regexp_full_match(bedrooms, '[0-9]{1,3}') AND regexp_full_match(price, '[0-9]{1,18}')
),
rungs AS (
    SELECT area, bedrooms, count(*) AS priced, quantile_cont(pv, 0.5) AS median_price_value
    FROM priced GROUP BY area, bedrooms
)
SELECT r.area, r.bedrooms, r.priced, r.median_price_value,
       r.median_price_value - l.median_price_value AS step_from_one_fewer
FROM rungs r LEFT JOIN rungs l
    ON r.area IS NOT DISTINCT FROM l.area AND r.bedrooms = l.bedrooms + 1
