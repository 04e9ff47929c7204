WITH bounds AS (
    SELECT if(min(p) = max(p), 0.5, 0) AS pad, min(p) - pad AS lo, max(p) + pad AS hi
    FROM rule_predictions HAVING count(*) > 0
), bins AS (
    SELECT bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high
    FROM (SELECT *, unnest(range(50)) AS bin FROM bounds)
)
SELECT bin, bin_low, bin_high, count(p) AS customer_count
FROM bins LEFT JOIN rule_predictions ON p >= bin_low AND (p < bin_high OR bin = 49)
GROUP BY ALL
