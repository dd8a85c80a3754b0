SELECT region, count(*) AS deals, sum(open_value)::BIGINT AS open_amount, sum(won_value)::BIGINT AS closed_won
FROM valued_deals
WHERE region IS NOT NULL
GROUP BY ALL
ORDER BY open_amount DESC, region
