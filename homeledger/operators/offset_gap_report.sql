-- Reference result of offset_gap_report, in DuckDB SQL over the input tables.
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS messages, count(*) - count(DISTINCT "offset") AS repeated_rows,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM listing_messages GROUP BY topic, "partition"
