SELECT * REPLACE (if(contains(email, '@'), email, NULL) AS email)
FROM contacts
WHERE COLUMNS(['contact_id', 'account_id']) IS NOT NULL
