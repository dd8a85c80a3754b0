SELECT forecast_category, unweighted, if(weight IS NULL, 0, unweighted * weight)::DOUBLE AS weighted
FROM (
    SELECT forecast_category, sum(amount)::BIGINT AS unweighted
    FROM fct_opportunities
    WHERE NOT is_closed
    GROUP BY ALL
)
LEFT JOIN (VALUES ('Commit', 0.90), ('Best Case', 0.50), ('Pipeline', 0.20)) AS weights(forecast_category, weight)
    USING (forecast_category)
ORDER BY weight DESC, forecast_category NULLS FIRST
