-- Each lead with what it adds to won revenue.
SELECT *, if(reached_closed_won, opp_amount, 0) AS won_value
FROM fct_funnel
