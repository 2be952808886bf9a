WITH counted AS (
    SELECT log.download_id, log.dataset_year, log.state_filter, count(*) AS n_requests,
           count(*) FILTER (page_id NOT IN (SELECT page_id FROM usable_pages)) AS n_unusable,
           count(n_records) AS n_pages_used, coalesce(sum(n_records), 0)::BIGINT AS n_records, max(announced) AS announced_count
    FROM api_pages AS log LEFT JOIN chained_pages USING (page_id)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN n_pages_used = 0 THEN 'no_start' WHEN announced_count IS NULL THEN 'no_count'
            WHEN n_records < announced_count THEN 'short' WHEN n_records > announced_count THEN 'over'
            ELSE 'complete' END AS status,
       CASE WHEN status IN ('short', 'no_start') THEN n_records END AS resume_offset
FROM counted
