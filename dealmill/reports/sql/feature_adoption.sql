SELECT feature, if(EXISTS (FROM stg_product_events), count(event_id), NULL) AS events
FROM (
    VALUES ('API'), ('Reports'), ('Dashboard Builder'), ('Integrations'), ('Workflow Automation'), ('Data Export')
) AS tracked(feature)
LEFT JOIN stg_product_events USING (feature)
GROUP BY feature
ORDER BY events DESC, feature
