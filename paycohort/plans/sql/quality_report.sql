SELECT count(*) AS n_rows, count(DISTINCT id) AS n_distinct_ids, count(*) - count(id) AS n_null_ids,
       count(*) - (SELECT count(DISTINCT raw_rows) FROM raw_rows) AS n_surplus_copies,
       100 * (count(*) - (SELECT count(DISTINCT raw_rows) FROM raw_rows)) / nullif(count(*), 0) AS surplus_pct,
       (SELECT count(*) FROM spelling_variants) AS n_variant_manufacturers,
       count(DISTINCT nature) AS n_natures_raw,
       count(DISTINCT regexp_replace(upper(nature), '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')) AS n_natures_normalised,
       n_natures_raw = n_natures_normalised AS natures_consistent,
       (SELECT count(*) FROM multi_specialty_hcps) AS n_multi_specialty_ids,
       count(*) - count(paid_on) AS n_unusable_dates
FROM typed_rows
