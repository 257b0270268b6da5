WITH proposals AS (
    SELECT party_id, 'RETENTION_LOYALTY_CREDIT' AS action_type,
           format(
               'Renews in {} days at a churn risk of {}; warning signs: {}.', nearest_renewal_days,
               round(churn_risk_score, 2)::VARCHAR, len(churn_reason_codes)
           ) AS reason_text
    FROM customer_360
    WHERE churn_risk_score > 0.15 AND total_premium > 0 AND nearest_renewal_days BETWEEN 0 AND 90
    UNION ALL BY NAME
    SELECT party_id, 'SUPERVISOR_RATE_REVIEW' AS action_type, policy_id AS evidence_ref,
           format('A quote undercuts the renewal of {} by more than 15 percent.', policy_id)
               AS reason_text
    FROM curated_policies WHERE rate_shock_flag
    UNION ALL BY NAME
    SELECT party_id, 'STALLED_CLAIM_ESCALATION' AS action_type, claim_id AS evidence_ref, days_open,
           format('The {} claim {} has waited {} days.', claim_type, claim_id, days_open)
               AS reason_text
    FROM curated_claims WHERE unresolved_flag
    UNION ALL BY NAME
    SELECT party_id, 'HONOUR_CALLBACK' AS action_type, interaction_id AS evidence_ref,
           format('An agent promised on call {} to ring again.', interaction_id) AS reason_text
    FROM call_enrichment WHERE ai_promised_callback
    UNION ALL BY NAME
    SELECT party_id, 'HOME_BUNDLE_CROSS_SELL' AS action_type, household_id AS evidence_ref,
           ['BUNDLE_GAP_HOME', 'MULTI_POLICY_DISCOUNT'] AS first_codes,
           'The household insures a car with us but no home.' AS reason_text
    FROM curated_customers JOIN household_bundle_gap USING (household_id) WHERE gap_needs_home
    UNION ALL BY NAME
    SELECT party_id, 'BILLING_MANDATE_REPAIR' AS action_type,
           format('Bills overdue or in collections: {}.', distressed_bills) AS reason_text
    FROM billing_rollup WHERE has_payment_distress
    UNION ALL BY NAME
    SELECT party_id, 'PROACTIVE_WINBACK' AS action_type,
           format(
               'The customer {} on a call.',
               if(ai_competitor_mention_score = 1, 'named another insurer', 'spoke of leaving')
           ) AS reason_text
    FROM ai_signals WHERE 1 IN (ai_competitor_mention_score, ai_churn_language_score)
)
SELECT party_id, action_type, evidence_ref, churn_risk_score AS propensity,
       total_premium AS premium_at_risk, nearest_renewal_days,
       coalesce(days_open, max_claim_days_open) AS max_claim_days_open,
       list_concat(first_codes, churn_reason_codes) AS reason_codes, reason_text
FROM proposals JOIN customer_360 USING (party_id)
