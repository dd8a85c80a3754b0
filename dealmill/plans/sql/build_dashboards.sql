FROM (
    SELECT 'overview', 'deal_summary', count(*), 7 FROM deal_summary
    UNION ALL SELECT 'overview', 'stage_distribution', count(*), 3 FROM stage_distribution
    UNION ALL SELECT 'overview', 'monthly_deals', count(*), 4 FROM monthly_deals
    UNION ALL SELECT 'overview', 'segment_deals', count(*), 5 FROM segment_deals
    UNION ALL SELECT 'overview', 'region_deals', count(*), 4 FROM region_deals
    UNION ALL SELECT 'deals', 'win_loss', count(*), 6 FROM win_loss
    UNION ALL SELECT 'deals', 'win_rate_segment', count(*), 5 FROM win_rate_segment
    UNION ALL SELECT 'deals', 'loss_reasons', count(*), 4 FROM loss_reasons
    UNION ALL SELECT 'deals', 'competitor_analysis', count(*), 6 FROM competitor_analysis
    UNION ALL SELECT 'deals', 'call_insights', count(*), 9 FROM call_insights
    UNION ALL SELECT 'deals', 'stage_conversion', count(*), 4 FROM stage_conversion
    UNION ALL SELECT 'deals', 'filtered_deals', count(*), 10 FROM filtered_deals
    UNION ALL SELECT 'forecast', 'forecast_summary', count(*), 4 FROM forecast_summary
    UNION ALL SELECT 'forecast', 'weighted_forecast', count(*), 3 FROM weighted_forecast
    UNION ALL SELECT 'forecast', 'quarterly_trends', count(*), 5 FROM quarterly_trends
    UNION ALL SELECT 'forecast', 'rep_performance', count(*), 10 FROM rep_performance
    UNION ALL SELECT 'forecast', 'rep_commit', count(*), 5 FROM rep_commit
    UNION ALL SELECT 'forecast', 'source_win_rate', count(*), 6 FROM source_win_rate
    UNION ALL SELECT 'forecast', 'velocity_by_segment', count(*), 4 FROM velocity_by_segment
    UNION ALL SELECT 'funnel', 'funnel_summary', count(*), 9 FROM funnel_summary
    UNION ALL SELECT 'funnel', 'conversion_rates', count(*), 2 FROM conversion_rates
    UNION ALL SELECT 'funnel', 'source_performance', count(*), 7 FROM source_performance
    UNION ALL SELECT 'funnel', 'channel_roi', count(*), 5 FROM channel_roi
    UNION ALL SELECT 'funnel', 'monthly_leads', count(*), 4 FROM monthly_leads
    UNION ALL SELECT 'funnel', 'engagement_vs_conversion', count(*), 4 FROM engagement_vs_conversion
    UNION ALL SELECT 'funnel', 'campaign_type_perf', count(*), 5 FROM campaign_type_perf
    UNION ALL SELECT 'adoption', 'usage_overview', count(*), 6 FROM usage_overview
    UNION ALL SELECT 'adoption', 'monthly_usage', count(*), 4 FROM monthly_usage
    UNION ALL SELECT 'adoption', 'segment_usage', count(*), 7 FROM segment_usage
    UNION ALL SELECT 'adoption', 'feature_adoption', count(*), 2 FROM feature_adoption
    UNION ALL SELECT 'adoption', 'engagement_tiers', count(*), 5 FROM engagement_tiers
    UNION ALL SELECT 'adoption', 'usage_vs_arr', count(*), 5 FROM usage_vs_arr
    UNION ALL SELECT 'adoption', 'top_accounts', count(*), 7 FROM top_accounts
) AS built(page, report, row_count, column_count)
