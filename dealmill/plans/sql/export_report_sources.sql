WITH measured(source_name, row_count, filled) AS (
    SELECT 'dim_accounts', (SELECT count(*) FROM dim_accounts), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM dim_accounts) AS counts
    UNION ALL SELECT 'dim_reps', (SELECT count(*) FROM dim_reps), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM dim_reps) AS counts
    UNION ALL SELECT 'fct_calls', (SELECT count(*) FROM fct_calls), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM fct_calls) AS counts
    UNION ALL SELECT 'fct_funnel', (SELECT count(*) FROM fct_funnel), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM fct_funnel) AS counts
    UNION ALL SELECT 'fct_opportunities', (SELECT count(*) FROM fct_opportunities), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM fct_opportunities) AS counts
    UNION ALL SELECT 'fct_product_usage', (SELECT count(*) FROM fct_product_usage), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM fct_product_usage) AS counts
    UNION ALL SELECT 'stg_opportunities', (SELECT count(*) FROM stg_opportunities), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM stg_opportunities) AS counts
    UNION ALL SELECT 'stg_stage_history', (SELECT count(*) FROM stg_stage_history), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM stg_stage_history) AS counts
)
SELECT source_name, column_name, position::INT AS position, row_count,
    row_count - (filled ->> column_name)::BIGINT AS null_count
FROM (
    SELECT *, unnest(json_keys(filled)) AS column_name, generate_subscripts(json_keys(filled), 1) AS position
    FROM measured
)
