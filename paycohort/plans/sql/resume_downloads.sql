WITH fetched AS (
    SELECT download_id, dataset_year, state_filter, total_amount_of_payment_usdollars AS text
    FROM api_records JOIN download_audit USING (download_id, dataset_year, state_filter)
    QUALIFY row_number() OVER (PARTITION BY download_id, dataset_year, state_filter ORDER BY record_id) - resume_offset
        BETWEEN 1 AND coalesce(ceil((announced_count - resume_offset) / 500) * 500, 'infinity')
), stored AS (
    SELECT *, 1 AS is_new FROM fetched
    UNION ALL
    SELECT download_id, dataset_year, state_filter,
           unnest(json_extract(reply, '$.results[*]')) ->> 'total_amount_of_payment_usdollars', 0
    FROM chained_pages
), received AS (
    SELECT download_id, dataset_year, state_filter, sum(is_new) AS n_new,
           sum(CASE WHEN isfinite(number) THEN number::VARCHAR::DECIMAL(30, 10) END) AS money
    FROM (SELECT *, TRY_CAST(regexp_extract(text, '^[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*$') AS DOUBLE) AS number FROM stored)
    GROUP BY ALL
), resumed AS (
    SELECT download_id, dataset_year, state_filter, status AS previous_status, coalesce(n_new, 0)::BIGINT AS n_fetched,
           n_records + n_fetched AS n_records, coalesce(money, 0)::DOUBLE AS total_amount,
           CASE status WHEN 'no_start' THEN n_fetched ELSE announced_count END AS announced_count
    FROM download_audit LEFT JOIN received USING (download_id, dataset_year, state_filter)
)
SELECT *,
       CASE WHEN announced_count IS NULL THEN 'no_count' WHEN n_records < announced_count THEN 'short'
            WHEN n_records > announced_count THEN 'over' ELSE 'complete' END AS status,
       CASE status WHEN 'short' THEN n_records END AS resume_offset
FROM resumed
