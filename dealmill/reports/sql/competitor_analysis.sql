SELECT
    competitor,
    count(*) AS deals,
    count(*) FILTER (is_won) AS won,
    count(*) FILTER (stage = 'Closed Lost') AS lost,
    won / nullif(count(*) FILTER (is_closed), 0) AS win_rate_pct,
    avg(competitor_mentions) AS avg_competitor_mentions
FROM fct_opportunities
WHERE competitor IS NOT NULL
GROUP BY competitor
ORDER BY deals DESC, competitor
