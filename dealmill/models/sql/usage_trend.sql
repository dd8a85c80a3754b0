SELECT *, (total_events - prev_month_events) / prev_month_events AS usage_trend_pct
FROM (
    SELECT *, lag(total_events) OVER series AS prev_month_events
    FROM account_monthly_usage
    WINDOW series AS (PARTITION BY account_id ORDER BY usage_month)
)
