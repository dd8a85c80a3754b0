SELECT
    date_trunc('quarter', close_date)::DATE AS quarter,
    sum(won_value)::BIGINT AS closed_won,
    sum(open_value)::BIGINT AS still_open,
    sum(lost_value)::BIGINT AS closed_lost,
    count(*) FILTER (is_won) AS won_count
FROM valued_deals
GROUP BY ALL
ORDER BY quarter
