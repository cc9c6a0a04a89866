-- Reference result of listing_field_completeness, in DuckDB SQL over the input tables.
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
per_field AS (
    SELECT 'address' AS field, count(*) FILTER (WHERE address IS NULL) AS nulls, count(*) FILTER (WHERE address = '') AS empties, count(*) AS n FROM latest
    UNION ALL
    SELECT 'description' AS field, count(*) FILTER (WHERE description IS NULL) AS nulls, count(*) FILTER (WHERE description = '') AS empties, count(*) AS n FROM latest
    UNION ALL
    SELECT 'link' AS field, count(*) FILTER (WHERE link IS NULL) AS nulls, count(*) FILTER (WHERE link = '') AS empties, count(*) AS n FROM latest
    UNION ALL
    SELECT 'pictures' AS field, count(*) FILTER (WHERE pictures IS NULL) AS nulls, count(*) FILTER (WHERE len(pictures) = 0) AS empties, count(*) AS n FROM latest
    UNION ALL
    SELECT 'price' AS field, count(*) FILTER (WHERE price IS NULL) AS nulls, count(*) FILTER (WHERE price = '') AS empties, count(*) AS n FROM latest
    UNION ALL
    SELECT 'bedrooms' AS field, count(*) FILTER (WHERE bedrooms IS NULL) AS nulls, count(*) FILTER (WHERE bedrooms = '') AS empties, count(*) AS n FROM latest
    UNION ALL
    SELECT 'bathrooms' AS field, count(*) FILTER (WHERE bathrooms IS NULL) AS nulls, count(*) FILTER (WHERE bathrooms = '') AS empties, count(*) AS n FROM latest
    UNION ALL
    SELECT 'receptions' AS field, count(*) FILTER (WHERE receptions IS NULL) AS nulls, count(*) FILTER (WHERE receptions = '') AS empties, count(*) AS n FROM latest
    UNION ALL
    SELECT 'tenure' AS field, count(*) FILTER (WHERE tenure IS NULL) AS nulls, count(*) FILTER (WHERE tenure = '') AS empties, count(*) AS n FROM latest
    UNION ALL
    SELECT 'time_remaining_on_lease' AS field, count(*) FILTER (WHERE time_remaining_on_lease IS NULL) AS nulls, count(*) FILTER (WHERE time_remaining_on_lease = '') AS empties, count(*) AS n FROM latest
    UNION ALL
    SELECT 'service_charge' AS field, count(*) FILTER (WHERE service_charge IS NULL) AS nulls, count(*) FILTER (WHERE service_charge = '') AS empties, count(*) AS n FROM latest
    UNION ALL
    SELECT 'council_tax_band' AS field, count(*) FILTER (WHERE council_tax_band IS NULL) AS nulls, count(*) FILTER (WHERE council_tax_band = '') AS empties, count(*) AS n FROM latest
    UNION ALL
    SELECT 'ground_rent' AS field, count(*) FILTER (WHERE ground_rent IS NULL) AS nulls, count(*) FILTER (WHERE ground_rent = '') AS empties, count(*) AS n FROM latest
    UNION ALL
    SELECT 'ground_rent_review' AS field, count(*) FILTER (WHERE ground_rent_review IS NULL) AS nulls, count(*) FILTER (WHERE ground_rent_review = '') AS empties, count(*) AS n FROM latest
)
SELECT field, nulls, empties, n - nulls - empties AS filled FROM per_field
