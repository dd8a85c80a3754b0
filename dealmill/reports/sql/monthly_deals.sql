SELECT
    date_trunc('month', created_date)::DATE AS month,
    sum(open_value)::BIGINT AS open_amount,
    sum(won_value)::BIGINT AS closed_won,
    count(*) AS deals_created
FROM valued_deals
GROUP BY ALL
ORDER BY month
