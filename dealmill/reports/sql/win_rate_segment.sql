SELECT
    account_segment,
    count(*) FILTER (is_won) AS won,
    count(*) FILTER (stage = 'Closed Lost') AS lost,
    count(*) FILTER (is_closed) AS total_closed,
    won / nullif(total_closed, 0) AS win_rate_pct
FROM fct_opportunities
GROUP BY account_segment
ORDER BY win_rate_pct DESC, account_segment
