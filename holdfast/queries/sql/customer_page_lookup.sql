WITH wanted AS (
    SELECT DISTINCT party_id, party_id IN (SELECT party_id FROM customer_360) AS is_customer
    FROM agent_questions WHERE party_id IS NOT NULL
), items (party_id, section, item_no, item_ref, item_ts, item_text, item_value) AS (
    SELECT party_id, 'PROFILE', 1, risk_band, NULL::TIMESTAMP, label, churn_risk_score
    FROM customer_profiles
    UNION ALL
    SELECT party_id, 'WORKLIST', rank_expected_loss, primary_cross_sell_lob, NULL, customer_name,
           expected_loss
    FROM retention_worklist
    UNION ALL
    SELECT party_id, 'CALL', call_no, interaction_id, interaction_date, ai_summary,
           ai_sentiment_score
    FROM sentiment_trajectory
    UNION ALL
    SELECT party_id, 'EVENT', event_no, related_id, event_ts, description, NULL
    FROM recent_timeline
    UNION ALL
    SELECT party_id, 'RECOMMENDED', rank_for_customer, action_type, NULL, action_name,
           expected_value
    FROM recommended_actions
    UNION ALL
    SELECT party_id, 'SUPPRESSED', rank_for_customer, action_type, NULL, action_name, expected_value
    FROM suppressed_actions
    UNION ALL
    SELECT party_id, 'NOT_FOUND', 1, NULL, NULL, NULL, NULL FROM wanted
)
SELECT party_id, section, item_no::BIGINT AS item_no, item_ref, item_ts, item_text,
       item_value::DECIMAL(24, 4) AS item_value
FROM items JOIN wanted USING (party_id)
WHERE is_customer = (section <> 'NOT_FOUND')
