-- Reference result of daily_page_fetches, in DuckDB SQL over the input tables.
SELECT kind, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS pages,
       count(DISTINCT url) AS distinct_urls, count(*) / count(DISTINCT url) AS refetch_ratio
FROM listing_pages GROUP BY 1, 2
