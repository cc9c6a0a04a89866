-- Reference result of listing_change_events, in DuckDB SQL over the input tables.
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
ordered AS (
    SELECT *, row_number() OVER w AS rn,
           lag(address) OVER w AS prev_address,
           lag(description) OVER w AS prev_description,
           lag(link) OVER w AS prev_link,
           lag(pictures) OVER w AS prev_pictures,
           lag(price) OVER w AS prev_price,
           lag(bedrooms) OVER w AS prev_bedrooms,
           lag(bathrooms) OVER w AS prev_bathrooms,
           lag(receptions) OVER w AS prev_receptions,
           lag(tenure) OVER w AS prev_tenure,
           lag(time_remaining_on_lease) OVER w AS prev_time_remaining_on_lease,
           lag(service_charge) OVER w AS prev_service_charge,
           lag(council_tax_band) OVER w AS prev_council_tax_band,
           lag(ground_rent) OVER w AS prev_ground_rent,
           lag(ground_rent_review) OVER w AS prev_ground_rent_review
    FROM accepted
    WINDOW w AS (PARTITION BY link ORDER BY "timestamp", "partition", "offset")
),
changes AS (
    SELECT link, "partition", "offset", "timestamp",
           list_filter([CASE WHEN address IS DISTINCT FROM prev_address THEN 'address' END, CASE WHEN description IS DISTINCT FROM prev_description THEN 'description' END, CASE WHEN link IS DISTINCT FROM prev_link THEN 'link' END, CASE WHEN pictures IS DISTINCT FROM prev_pictures THEN 'pictures' END, CASE WHEN price IS DISTINCT FROM prev_price THEN 'price' END, CASE WHEN bedrooms IS DISTINCT FROM prev_bedrooms THEN 'bedrooms' END, CASE WHEN bathrooms IS DISTINCT FROM prev_bathrooms THEN 'bathrooms' END, CASE WHEN receptions IS DISTINCT FROM prev_receptions THEN 'receptions' END, CASE WHEN tenure IS DISTINCT FROM prev_tenure THEN 'tenure' END, CASE WHEN time_remaining_on_lease IS DISTINCT FROM prev_time_remaining_on_lease THEN 'time_remaining_on_lease' END, CASE WHEN service_charge IS DISTINCT FROM prev_service_charge THEN 'service_charge' END, CASE WHEN council_tax_band IS DISTINCT FROM prev_council_tax_band THEN 'council_tax_band' END, CASE WHEN ground_rent IS DISTINCT FROM prev_ground_rent THEN 'ground_rent' END, CASE WHEN ground_rent_review IS DISTINCT FROM prev_ground_rent_review THEN 'ground_rent_review' END], lambda x: x IS NOT NULL) AS changed_fields
    FROM ordered WHERE rn > 1
)
SELECT * FROM changes WHERE len(changed_fields) > 0
