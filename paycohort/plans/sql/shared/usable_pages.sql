SELECT download_id, dataset_year, state_filter, page_offset, page_id, reply,
       json_array_length(reply, '$.results')::BIGINT AS n_records,
       CASE WHEN json_type(reply, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(reply ->> '$.count' AS BIGINT) END AS announced
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS reply FROM api_pages)
WHERE json_type(reply, '$.results') = 'ARRAY'
