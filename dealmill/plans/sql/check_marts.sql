WITH keys(table_name, column_name, id, month) AS (
    SELECT 'dim_accounts', 'account_id', account_id, NULL::DATE FROM dim_accounts
    UNION ALL SELECT 'dim_reps', 'owner_id', owner_id, NULL FROM dim_reps
    UNION ALL SELECT 'fct_calls', 'call_id', call_id, NULL FROM fct_calls
    UNION ALL SELECT 'fct_funnel', 'lead_id', lead_id, NULL FROM fct_funnel
    UNION ALL SELECT 'fct_opportunities', 'opp_id', opp_id, NULL FROM fct_opportunities
    UNION ALL SELECT 'fct_product_usage', 'account_id', account_id, usage_month FROM fct_product_usage
), links(table_name, column_name, parent, id) AS (
    SELECT 'fct_calls', 'account_id', 'dim_accounts', account_id FROM fct_calls
    UNION ALL SELECT 'fct_calls', 'owner_id', 'dim_reps', owner_id FROM fct_calls
    UNION ALL SELECT 'fct_calls', 'opp_id', 'fct_opportunities', opp_id FROM fct_calls
    UNION ALL SELECT 'fct_funnel', 'converted_account_id', 'dim_accounts', converted_account_id FROM fct_funnel
    UNION ALL SELECT 'fct_funnel', 'converted_opp_id', 'fct_opportunities', converted_opp_id FROM fct_funnel
    UNION ALL SELECT 'fct_opportunities', 'account_id', 'dim_accounts', account_id FROM fct_opportunities
    UNION ALL SELECT 'fct_opportunities', 'owner_id', 'dim_reps', owner_id FROM fct_opportunities
    UNION ALL SELECT 'fct_product_usage', 'account_id', 'dim_accounts', account_id FROM fct_product_usage
), marts(table_name, key, foreign_keys) AS (
    VALUES
        ('dim_accounts', 'account_id', []),
        ('dim_reps', 'owner_id', []),
        ('fct_calls', 'call_id', ['account_id', 'owner_id', 'opp_id']),
        ('fct_funnel', 'lead_id', ['converted_account_id', 'converted_opp_id']),
        ('fct_opportunities', 'opp_id', ['account_id', 'owner_id']),
        ('fct_product_usage', 'account_id,usage_month', ['account_id'])
), declared(rule, table_name, column_name) AS (
    SELECT 'not_null', table_name, split_part(key, ',', 1) FROM marts
    UNION ALL SELECT 'unique', table_name, key FROM marts
    UNION ALL SELECT 'relationships', table_name, unnest(foreign_keys) FROM marts
), failed(rule, table_name, column_name, failure) AS (
    SELECT 'not_null', table_name, column_name, 1 FROM keys WHERE id IS NULL
    UNION ALL
    SELECT 'unique', table_name, key, 1 FROM keys JOIN marts USING (table_name)
    WHERE id IS NOT NULL GROUP BY table_name, key, id, month HAVING count(*) > 1
    UNION ALL
    SELECT 'relationships', links.table_name, links.column_name, 1
    FROM links ANTI JOIN keys ON keys.table_name = parent AND keys.id = links.id WHERE links.id IS NOT NULL
)
SELECT
    declared.*,
    (SELECT count(*) FROM keys WHERE keys.table_name = declared.table_name) AS row_count,
    count(failure) AS failures,
    CASE WHEN failures = 0 THEN 'pass' WHEN rule = 'unique' THEN 'error' ELSE 'warn' END AS status
FROM declared
LEFT JOIN failed USING (rule, table_name, column_name)
GROUP BY rule, table_name, column_name
