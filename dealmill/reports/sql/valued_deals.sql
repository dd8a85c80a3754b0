-- Each deal with what it adds to the open, won and lost totals.
SELECT
    *,
    if(NOT is_closed, amount, 0) AS open_value,
    if(is_won, amount, 0) AS won_value,
    if(stage = 'Closed Lost', amount, 0) AS lost_value
FROM fct_opportunities
