-- Reference result of store_vs_log_diff, in DuckDB SQL over the input tables.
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
joined AS (
    SELECT coalesce(s.link, l.link) AS link, s.link AS s_link, l.link AS l_link,
           list_filter([CASE WHEN s.address IS DISTINCT FROM l.address THEN 'address' END, CASE WHEN s.description IS DISTINCT FROM l.description THEN 'description' END, CASE WHEN s.link IS DISTINCT FROM l.link THEN 'link' END, CASE WHEN NOT (s.pictures IS NOT DISTINCT FROM l.pictures OR (s.pictures IS NULL AND len(l.pictures) = 0)) THEN 'pictures' END, CASE WHEN s.price IS DISTINCT FROM l.price THEN 'price' END, CASE WHEN s.bedrooms IS DISTINCT FROM l.bedrooms THEN 'bedrooms' END, CASE WHEN s.bathrooms IS DISTINCT FROM l.bathrooms THEN 'bathrooms' END, CASE WHEN s.receptions IS DISTINCT FROM l.receptions THEN 'receptions' END, CASE WHEN s.tenure IS DISTINCT FROM l.tenure THEN 'tenure' END, CASE WHEN s.time_remaining_on_lease IS DISTINCT FROM l.time_remaining_on_lease THEN 'time_remaining_on_lease' END, CASE WHEN s.service_charge IS DISTINCT FROM l.service_charge THEN 'service_charge' END, CASE WHEN s.council_tax_band IS DISTINCT FROM l.council_tax_band THEN 'council_tax_band' END, CASE WHEN s.ground_rent IS DISTINCT FROM l.ground_rent THEN 'ground_rent' END, CASE WHEN s.ground_rent_review IS DISTINCT FROM l.ground_rent_review THEN 'ground_rent_review' END], lambda x: x IS NOT NULL) AS d
    FROM listing_store s FULL OUTER JOIN latest l ON s.link = l.link
),
labelled AS (
    SELECT link, CASE WHEN s_link IS NULL THEN 'new' WHEN l_link IS NULL THEN 'not_in_log'
                      WHEN len(d) = 0 THEN 'unchanged' ELSE 'changed' END AS status, d
    FROM joined
)
SELECT link, status, CASE WHEN status = 'changed' THEN d ELSE []::VARCHAR[] END AS changed_fields FROM labelled
