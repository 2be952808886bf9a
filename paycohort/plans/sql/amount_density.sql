WITH grid AS (
    SELECT scale, point, h, low + (point - 1) * (high - low) / 199 AS x
    FROM (
        SELECT scale, min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(*), -0.2) AS h, unnest(range(1, 201))::INT AS point
        FROM scaled_values WHERE scale IN ('raw', 'log') GROUP BY scale HAVING low < high
    )
), estimates AS (
    SELECT scale, point, grid.x, avg(exp(-pow((grid.x - v.x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN scaled_values AS v USING (scale)
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN density < 1e-15 THEN 0 ELSE density END AS density) FROM estimates
