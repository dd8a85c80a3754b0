SELECT * REPLACE (abs(employee_count) AS employee_count, abs(arr) AS arr)
FROM accounts
WHERE account_id IS NOT NULL
