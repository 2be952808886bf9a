WITH RECURSIVE earliest AS (
    SELECT * FROM usable_pages
    QUALIFY row_number() OVER (PARTITION BY download_id, dataset_year, state_filter, page_offset ORDER BY page_id) = 1
), chain AS (
    SELECT * FROM earliest WHERE page_offset = 0
    UNION ALL
    SELECT page.* REPLACE (chain.announced AS announced)
    FROM earliest AS page JOIN chain USING (download_id, dataset_year, state_filter)
    WHERE chain.n_records > 0 AND page.page_offset = chain.page_offset + chain.n_records AND page.page_offset < chain.announced
)
SELECT * FROM chain
