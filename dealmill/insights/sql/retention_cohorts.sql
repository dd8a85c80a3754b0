WITH starts AS (
    SELECT account_id, min(usage_month) AS cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_accounts
    FROM account_monthly_usage
    WHERE account_id IS NOT NULL
    GROUP BY account_id
)
SELECT
    cohort_month, date_diff('month', cohort_month, usage_month) AS months_later,
    count(*) AS active_accounts, cohort_accounts, active_accounts / cohort_accounts AS retention
FROM account_monthly_usage
JOIN starts USING (account_id)
GROUP BY cohort_month, months_later, cohort_accounts
