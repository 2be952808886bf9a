WITH years AS (
    SELECT program_year, count(*) AS n_payments, coalesce(sum(money), 0)::DOUBLE AS total_amount, count(DISTINCT id) AS n_hcps
    FROM typed_rows WHERE program_year IS NOT NULL GROUP BY ALL
)
SELECT this.*, round_even(this.total_amount / nullif(this.n_hcps, 0), 0) AS amount_per_hcp,
       100 * (this.total_amount / nullif(previous.total_amount, 0) - 1) AS amount_change_pct,
       100 * (this.n_hcps / nullif(previous.n_hcps, 0) - 1) AS hcp_change_pct
FROM years AS this LEFT JOIN years AS previous ON previous.program_year = this.program_year - 1
