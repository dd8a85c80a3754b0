WITH quarters AS (
    SELECT
        account_id,
        (date_trunc('quarter', event_timestamp) + INTERVAL 3 MONTHS)::DATE AS cutoff,
        date_diff('quarter', event_timestamp, :as_of) AS age,
        count(*) AS recent_events
    FROM stg_product_events
    SEMI JOIN stg_accounts USING (account_id)
    GROUP BY ALL
)
SELECT
    this.account_id,
    this.cutoff,
    CASE this.age WHEN 1 THEN 'score' WHEN 2 THEN 'test' ELSE 'train' END AS split,
    if(this.age > 1, later.cutoff IS NULL, NULL) AS label,
    this.recent_events
FROM quarters AS this
LEFT JOIN quarters AS later ON later.account_id = this.account_id AND later.age = this.age - 1
WHERE this.age BETWEEN 1 AND 5
