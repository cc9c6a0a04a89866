-- Reference result of latest_detail_pages, in DuckDB SQL over the input tables.
SELECT url, page_id, fetched_at, count(*) OVER (PARTITION BY url) AS fetches
FROM listing_pages WHERE kind = 'detail'
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
