"""Source system code lists and the SQL predicates on them that are shared across jobs.

Codes are matched exactly, so padded or lowercase codes are treated as unknown. Use
``operators.conform`` to normalize them first if needed.
"""

LINES_OF_BUSINESS = ("AUTO", "HOME", "UMBRELLA", "RENTERS")
CHANNELS = ("PHONE", "EMAIL", "CHAT", "WEB", "AGENT_NOTE")

POLICY_IN_FORCE = "status IN ('ACTIVE', 'PENDING_RENEWAL')"
PENDING_RENEWAL = "status = 'PENDING_RENEWAL'"

CLAIM_OPEN = "claim_status IN ('OPEN', 'REOPENED')"
CLAIM_DENIED = "claim_status = 'DENIED'"
# No table records lawsuits, so use a reserve far above the payout on an at-fault claim as a proxy.
CLAIM_LITIGATION_RISK = "(claim_status = 'OPEN' AND fault_indicator = 'AT_FAULT' AND reserve_amount > 2 * paid_amount)"

BILL_DELINQUENT = "billing_status IN ('PAST_DUE', 'COLLECTIONS')"
BILL_IN_COLLECTIONS = "billing_status = 'COLLECTIONS'"

PHONE_CALL = "channel = 'PHONE'"
WEB_VISIT = "channel = 'WEB'"
OUTBOUND = "direction = 'OUTBOUND'"
RISK_PAGE = "topic IN ('CANCELLATION_PAGE', 'RATE_COMPARISON')"
CANCELLATION_REQUEST = "topic = 'CANCELLATION_REQUEST'"

RECOMMENDED = "status = 'RECOMMENDED'"
SUPPRESSED = "status = 'SUPPRESSED'"
