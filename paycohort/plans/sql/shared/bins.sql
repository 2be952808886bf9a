WITH ranges AS (
    SELECT scale, min(x) - (min(x) = max(x))::INT / 2 AS low, max(x) + (min(x) = max(x))::INT / 2 AS high,
           unnest(range(1, 51))::INT AS bin
    FROM scaled_values GROUP BY scale
), edges AS (
    SELECT scale, bin, low + (bin - 1) * ((high - low) / 50) AS lower_edge,
           CASE WHEN bin = 50 THEN high ELSE low + bin * ((high - low) / 50) END AS upper_edge
    FROM ranges
)
SELECT edges.*, count(x) AS n
FROM edges LEFT JOIN scaled_values AS v ON v.scale = edges.scale AND x >= lower_edge AND (x < upper_edge OR bin = 50)
GROUP BY ALL
