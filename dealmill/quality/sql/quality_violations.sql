WITH orphans(table_name, column_name, bad_value) AS (
    SELECT 'opportunities', 'account_id', account_id FROM opportunities ANTI JOIN accounts USING (account_id)
    UNION ALL SELECT 'contacts', 'account_id', account_id FROM contacts ANTI JOIN accounts USING (account_id)
    UNION ALL SELECT 'product_users', 'account_id', account_id FROM product_users ANTI JOIN accounts USING (account_id)
    UNION ALL SELECT 'call_trackers', 'call_id', call_id FROM call_trackers ANTI JOIN calls USING (call_id)
    UNION ALL SELECT 'lead_activities', 'lead_id', lead_id FROM lead_activities ANTI JOIN leads USING (lead_id)
)
SELECT 'unique' AS rule, *, count(*) AS n_records
FROM checked_keys
WHERE bad_value IS NOT NULL AND table_name <> 'product_users'
GROUP BY ALL
HAVING n_records > 1
UNION ALL SELECT 'not_null', *, 1 FROM checked_keys WHERE bad_value IS NULL
UNION ALL SELECT 'relationships', *, 1 FROM orphans WHERE bad_value IS NOT NULL
