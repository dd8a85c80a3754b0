SELECT
    rep_name, closed_won_revenue, open_amount, commit_amount, best_case_amount,
    won_deals, win_rate, avg_deal_size, total_calls, completed_calls
FROM dim_reps
ORDER BY closed_won_revenue DESC, rep_name
