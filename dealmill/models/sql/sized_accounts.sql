SELECT *, if(employee_count <= 200, 'SMB', if(employee_count <= 2000, 'Mid-Market', 'Enterprise')) AS segment
FROM stg_accounts
