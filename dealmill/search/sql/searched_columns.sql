FROM (
    VALUES
        ('dim_accounts', 'account_id', 1, 'accountId'),
        ('dim_accounts', 'name', 2, 'accountName'),
        ('fct_calls', 'opp_id', 12, 'id'),
        ('fct_calls', 'opp_name', 13, 'opportunityName'),
        ('fct_calls', 'account_id', 17, 'accountId'),
        ('fct_calls', 'account_name', 18, 'accountName'),
        ('fct_funnel', 'lead_id', 1, 'id'),
        ('fct_funnel', 'first_name', 2, 'personName'),
        ('fct_funnel', 'last_name', 3, 'personName'),
        ('fct_funnel', 'email', 4, 'email'),
        ('fct_funnel', 'company', 5, 'accountName'),
        ('fct_funnel', 'converted_opp_id', 10, 'id'),
        ('fct_funnel', 'converted_account_id', 11, 'accountId'),
        ('fct_funnel', 'email_clicks', 19, 'email'),
        ('fct_opportunities', 'opp_id', 1, 'id'),
        ('fct_opportunities', 'opp_name', 2, 'opportunityName'),
        ('fct_opportunities', 'account_id', 16, 'accountId'),
        ('fct_opportunities', 'account_name', 17, 'accountName'),
        ('fct_opportunities', 'attributed_lead_id', 46, 'id'),
        ('fct_product_usage', 'account_id', 1, 'accountId'),
        ('fct_product_usage', 'account_name', 2, 'accountName'),
        ('stg_accounts', 'account_id', 1, 'accountId'),
        ('stg_accounts', 'name', 2, 'accountName'),
        ('stg_calls', 'opp_id', 2, 'id'),
        ('stg_contact_roles', 'contact_role_id', 1, 'id'),
        ('stg_contact_roles', 'contact_id', 2, 'id'),
        ('stg_contact_roles', 'opp_id', 3, 'id'),
        ('stg_contacts', 'contact_id', 1, 'id'),
        ('stg_contacts', 'account_id', 2, 'accountId'),
        ('stg_contacts', 'first_name', 3, 'personName'),
        ('stg_contacts', 'last_name', 4, 'personName'),
        ('stg_contacts', 'email', 5, 'email'),
        ('stg_lead_activities', 'lead_id', 2, 'id'),
        ('stg_leads', 'lead_id', 1, 'id'),
        ('stg_leads', 'first_name', 2, 'personName'),
        ('stg_leads', 'last_name', 3, 'personName'),
        ('stg_leads', 'email', 4, 'email'),
        ('stg_leads', 'company', 5, 'accountName'),
        ('stg_leads', 'converted_opp_id', 9, 'id'),
        ('stg_leads', 'converted_account_id', 10, 'accountId'),
        ('stg_opportunities', 'opp_id', 1, 'id'),
        ('stg_opportunities', 'account_id', 2, 'accountId'),
        ('stg_product_events', 'account_id', 3, 'accountId'),
        ('stg_product_users', 'account_id', 2, 'accountId'),
        ('stg_product_users', 'email', 3, 'email'),
        ('stg_stage_history', 'opp_id', 2, 'id')
) AS searched(table_name, column_name, position, role)
