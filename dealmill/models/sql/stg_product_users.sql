WITH newest AS (
    SELECT DISTINCT ON (product_user_id) *
    FROM product_users AS record
    WHERE COLUMNS(['product_user_id', 'account_id']) IS NOT NULL
    ORDER BY product_user_id, signup_date DESC NULLS LAST, record
)
SELECT * REPLACE (if(contains(email, '@'), email, NULL) AS email)
FROM newest
