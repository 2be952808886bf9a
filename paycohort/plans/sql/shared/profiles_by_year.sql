SELECT id AS covered_recipient_profile_id, program_year,
       count(*) AS n_payments,
       coalesce(sum(money), 0)::DOUBLE AS total_amount,
       sum(money)::DOUBLE / count(money) AS mean_amount,
       median(amount) AS median_amount,
       count(DISTINCT manufacturer) AS n_manufacturers,
       count(DISTINCT nature) AS n_natures,
       first(specialty ORDER BY specialty_rows DESC, specialty) AS specialty,
       min(state) AS state,
       coalesce(sum(money) FILTER (nature = 'Food and Beverage') / nullif(sum(money), 0), 0)::DOUBLE AS share_food,
       coalesce(sum(money) FILTER (nature = 'Travel and Lodging') / nullif(sum(money), 0), 0)::DOUBLE AS share_travel,
       coalesce(sum(money) FILTER (nature = 'Consulting Fee') / nullif(sum(money), 0), 0)::DOUBLE AS share_consulting,
       coalesce(sum(money) FILTER (nature = 'Compensation for services other than consulting, including serving as faculty or as a speaker at a venue other than a continuing education program') / nullif(sum(money), 0), 0)::DOUBLE AS share_speaker,
       coalesce(sum(money) FILTER (nature = 'Education') / nullif(sum(money), 0), 0)::DOUBLE AS share_education,
       CASE WHEN (id, program_year + 1) IN (SELECT (id, program_year) FROM clean_rows WHERE program_year IS NOT NULL) THEN 1
            WHEN program_year + 1 IN (SELECT program_year FROM clean_rows) THEN 0 END AS retenu
FROM (SELECT *, count(*) OVER (PARTITION BY id, program_year, specialty) AS specialty_rows FROM clean_rows)
WHERE program_year IS NOT NULL
GROUP BY id, program_year
