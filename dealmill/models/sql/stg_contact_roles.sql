SELECT DISTINCT ON (contact_id, opp_id) *
FROM contact_roles
WHERE COLUMNS(['contact_role_id', 'contact_id', 'opp_id']) IS NOT NULL
ORDER BY contact_id, opp_id, contact_role_id, role NULLS LAST, is_primary NULLS LAST
