-- The actions that each triggered rule blocks.
SELECT unnest(['S01', 'S03', 'S04', 'S05', 'S07', 'S09', 'S10']) AS rule_id,
       'HOME_BUNDLE_CROSS_SELL' AS action_type
UNION ALL SELECT 'S04', 'RETENTION_LOYALTY_CREDIT'
UNION ALL SELECT 'S07', action_type FROM action_catalog WHERE category = 'RETENTION'
UNION ALL SELECT 'S11', action_type FROM action_catalog WHERE channel <> 'SYSTEM'
UNION ALL SELECT unnest(['S02', 'S12']), action_type FROM action_catalog
