SELECT
    count(DISTINCT account_id) AS active_accounts,
    sum(total_events)::BIGINT AS total_events,
    sum(active_users)::BIGINT AS total_user_months,
    floor(avg(10 * total_events) + 0.5) / 10 AS avg_events_per_account_month,
    floor(avg(10 * active_users) + 0.5) / 10 AS avg_users_per_account_month,
    floor(avg(10 * unique_features_used) + 0.5) / 10 AS avg_features_used
FROM fct_product_usage
