SELECT
    opp_id,
    if(is_closed, if(date_diff('quarter', close_date, :as_of) > 2, 'train', 'test'), 'score') AS split,
    if(is_closed, is_won IS TRUE, NULL) AS label
FROM stg_opportunities
