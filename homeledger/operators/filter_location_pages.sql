-- Reference result of filter_location_pages, in DuckDB SQL over the input tables.
SELECT page_id, url, search_location, fetched_at
FROM listing_pages WHERE kind = 'results' AND search_location = 'Ambersea'
