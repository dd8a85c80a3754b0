-- One row per searchable value of every record, with what the record says about its account.
WITH records AS (
    SELECT 'dim_accounts' AS table_name, account_id AS record_id, * FROM dim_accounts
    UNION ALL BY NAME
    SELECT 'fct_calls' AS table_name, call_id AS record_id, * FROM fct_calls
    UNION ALL BY NAME
    SELECT 'fct_funnel' AS table_name, lead_id AS record_id, * FROM fct_funnel
    UNION ALL BY NAME
    SELECT 'fct_opportunities' AS table_name, opp_id AS record_id, * FROM fct_opportunities
    UNION ALL BY NAME
    SELECT 'fct_product_usage' AS table_name, account_id AS record_id, * FROM fct_product_usage
    UNION ALL BY NAME
    SELECT 'stg_accounts' AS table_name, account_id AS record_id, * FROM stg_accounts
    UNION ALL BY NAME
    SELECT 'stg_calls' AS table_name, call_id AS record_id, * FROM stg_calls
    UNION ALL BY NAME
    SELECT 'stg_contact_roles' AS table_name, contact_role_id AS record_id, * FROM stg_contact_roles
    UNION ALL BY NAME
    SELECT 'stg_contacts' AS table_name, contact_id AS record_id, * FROM stg_contacts
    UNION ALL BY NAME
    SELECT 'stg_lead_activities' AS table_name, activity_id AS record_id, * FROM stg_lead_activities
    UNION ALL BY NAME
    SELECT 'stg_leads' AS table_name, lead_id AS record_id, * FROM stg_leads
    UNION ALL BY NAME
    SELECT 'stg_opportunities' AS table_name, opp_id AS record_id, * FROM stg_opportunities
    UNION ALL BY NAME
    SELECT 'stg_product_events' AS table_name, event_id AS record_id, * FROM stg_product_events
    UNION ALL BY NAME
    SELECT 'stg_product_users' AS table_name, product_user_id AS record_id, * FROM stg_product_users
    UNION ALL BY NAME
    SELECT 'stg_stage_history' AS table_name, stage_history_id AS record_id, * FROM stg_stage_history
), described AS (
    SELECT
        if(table_name LIKE 'stg%', 'staging', 'marts') AS layer, table_name, record_id, usage_month,
        ifnull(account_id, converted_account_id) AS linked_id,
        list_filter([account_name, name, company], lambda part: part <> '')[1] AS stated_name,
        array_to_string(
            list_filter([first_name, last_name, email, company, name, account_name, opp_name], lambda part: part <> ''),
            ', '
        ) AS matched_record,
        COLUMNS(lambda c: c SIMILAR TO '.*(_id|name|email.*|company)' AND c NOT IN ('table_name', 'record_id'))::VARCHAR
    FROM records
), cells AS (
    UNPIVOT described
    ON COLUMNS(* EXCLUDE (layer, table_name, record_id, usage_month, linked_id, stated_name, matched_record))
    INTO NAME column_name VALUE matched_value
)
SELECT *, lower(matched_value) AS value_text
FROM cells
JOIN searched_columns USING (table_name, column_name)
