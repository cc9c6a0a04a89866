-- Reference result of unmatched_search_locations, in DuckDB SQL over the input tables.
WITH results AS (
    SELECT search_location, count(*) AS pages FROM listing_pages WHERE kind = 'results' GROUP BY search_location
),
loose AS (
    SELECT lower(regexp_replace(name, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS k, min(name) AS suggestion
    FROM search_areas GROUP BY 1
)
SELECT r.search_location, r.pages, l.suggestion
FROM results r LEFT JOIN loose l ON lower(regexp_replace(r.search_location, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) = l.k
WHERE r.search_location IS NULL OR r.search_location NOT IN (SELECT name FROM search_areas)
