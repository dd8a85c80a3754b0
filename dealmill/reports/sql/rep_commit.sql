SELECT rep_name, commit_amount, best_case_amount, open_amount, closed_won_revenue
FROM dim_reps
WHERE greatest(commit_amount, best_case_amount) > 0
ORDER BY commit_amount DESC, rep_name
