"""Warehouse paths for each job's output."""

QUARANTINE = "raw/quarantine"
KEY_VALIDATION = "raw/key_validation"

MODEL_REPLIES = "enriched/model_replies"
WORD_LIST_REPLIES = "enriched/word_list_replies"
ENRICHED_CALLS = "enriched/calls"
WAITING_CALLS = "enriched/waiting_calls"
CALL_VECTORS = "enriched/call_vectors"

CUSTOMER_360 = "serving/customer_360"
TIMELINE = "serving/customer_timeline"
BUNDLE_GAPS = "serving/household_bundle_gap"
ACTION_CATALOG = "serving/action_catalog"
SUPPRESSIONS = "serving/suppressions"
BLOCKING_CONTACTS = "serving/blocking_contacts"
BLOCKED_PARTIES = "serving/blocked_parties"
RECOMMENDATIONS = "serving/recommendations"
ALLOWED_ACTIONS = "serving/allowed_actions"
WORKLIST = "serving/retention_worklist"
CALL_SENTIMENT = "serving/call_sentiment"

ACTIVITY = "lookup/party_activity"
STANDING = "lookup/party_standing"
WINDOW_ENDS = "lookup/window_ends"
STALE_PARTIES = "lookup/stale_parties"
KNOWN_CALLS = "lookup/calls"
FIRST_REPLIES = "lookup/first_replies"
WORKLIST_PLACES = "lookup/worklist_places"
WORKLIST_CELLS = "lookup/worklist_cells"

ACTION_LOG = "app/action_log"
REQUEST_DECISIONS = "app/request_decisions"
ALERT_OUTBOX = "app/alert_outbox"
ANSWERS = "app/answers"
GUARDRAIL_REPORT = "app/guardrail_report"
RUN_REPORTS = "app/run_reports"

TERM_INDEX = "search/terms"
TERM_PROFILES = "search/term_profiles"
VECTOR_INDEX = "search/vectors"

THEME_CENTRES = "models/theme_centres"
CHURN_WEIGHTS = "models/churn_weights"
CHURN_LANGUAGE_MODEL = "models/churn_language"
SENTIMENT_MODEL = "models/sentiment"
EMBEDDING_MODEL = "models/embeddings"


def raw(table: str) -> str:
    """Return the path of a loaded or merged raw table."""
    return f"raw/{table}"


def curated(table: str) -> str:
    """Return the path of a curated table."""
    return f"curated/{table}"


def export(table: str) -> str:
    """Return the path of a raw table's CSV export."""
    return f"export/{table}"


def progress(table: str) -> str:
    """Return the path that records which source versions a table has processed."""
    return f"progress/{table}"


def stream_progress(stream: str) -> str:
    """Return a stream's checkpoint path. Keep the checkpoint with the tables the stream wrote."""
    return f"streams/{stream}"
