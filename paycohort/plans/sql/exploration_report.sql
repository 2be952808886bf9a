SELECT (SELECT median(amount) FROM typed_rows) AS median_amount,
       (SELECT program_year FROM monthly_seasonality WHERE is_peak) AS peak_year,
       (SELECT month FROM monthly_seasonality WHERE is_peak) AS peak_month,
       (SELECT n_payments FROM monthly_seasonality WHERE is_peak) AS peak_payments,
       (SELECT amount_change_pct FROM yearly_summary WHERE program_year = 2023) AS amount_change_pct,
       (SELECT hcp_change_pct FROM yearly_summary WHERE program_year = 2023) AS hcp_change_pct,
       (SELECT 100 * avg((5 * running <= 4 * grand)::INT) FROM ranked_totals WHERE grand > 0) AS hcp_pct_for_80,
       (SELECT 100 * sum(spend * (place <= n // 10)::INT)::DOUBLE / max(grand) FROM ranked_totals WHERE grand > 0) AS top_decile_pct,
       (SELECT sum(share_pct) FROM market_share WHERE position <= 5) AS top5_manufacturer_pct,
       (SELECT sum(share_pct) FROM market_share) AS top10_manufacturer_pct,
       (SELECT retention_rate FROM retention_summary) AS retention_rate
