WITH ages AS (
    SELECT DISTINCT account_segment, cycle_days AS age_days FROM fct_opportunities WHERE is_closed AND cycle_days >= 0
), steps AS (
    SELECT account_segment, age_days, count(*) AS at_risk,
        count(*) FILTER (cycle_days = age_days AND is_closed AND is_won) AS won,
        count(*) FILTER (cycle_days = age_days AND is_closed AND is_won IS NOT TRUE) AS lost
    FROM ages JOIN fct_opportunities USING (account_segment)
    WHERE cycle_days >= age_days
    GROUP BY ALL
), curve AS (
    SELECT *, ifnull(product(1 - (won + lost) / at_risk) OVER earlier, 1) AS open_before
    FROM steps
    WINDOW earlier AS (PARTITION BY account_segment ORDER BY age_days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    * EXCLUDE (open_before),
    open_before * (at_risk - won - lost) / at_risk AS open_share,
    sum(open_before * won / at_risk) OVER so_far AS won_share,
    sum(open_before * lost / at_risk) OVER so_far AS lost_share
FROM curve
WINDOW so_far AS (PARTITION BY account_segment ORDER BY age_days)
