WITH logged AS (
    SELECT covered_recipient_profile_id,
           ln(1 + CASE WHEN COLUMNS('^n_|_amount$') > -1 THEN COLUMNS('^n_|_amount$') ELSE 0 END),
           COLUMNS('^share_')
    FROM profiles
)
SELECT covered_recipient_profile_id,
       (COLUMNS('^[^c].*') - avg(COLUMNS('^[^c].*')) OVER ())
           / coalesce(nullif(stddev_pop(COLUMNS('^[^c].*')) OVER (), 0), 1) AS "z_\0"
FROM logged
