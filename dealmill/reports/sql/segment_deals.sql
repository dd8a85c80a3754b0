SELECT
    account_segment,
    count(*) AS deals,
    sum(open_value)::BIGINT AS open_amount,
    sum(won_value)::BIGINT AS closed_won,
    avg(amount) FILTER (is_won) AS avg_deal_size
FROM valued_deals
GROUP BY ALL
ORDER BY open_amount DESC, account_segment
