"""Test datasets, each a book of business. All names, addresses and transcripts are synthetic."""

import json
import random
from datetime import date, datetime

from holdfast.functions.codes import CHANNELS, LINES_OF_BUSINESS
from holdfast.operators.catalog import CATALOG
from holdfast.sources.schemas import TABLE_COLUMNS, RAW_TABLES
from tests.support import ago, day

ACTION_TYPES = [action.action_type for action in CATALOG]


def customers(*party_ids, **overrides):
    """Build household and party rows for adults who joined today, one per household."""
    profile = {"date_of_birth": date(1980, 1, 1), "created_at": ago(0), **overrides}
    return {
        "households": [{"household_id": f"home-{party}"} for party in party_ids],
        "parties": [
            {"party_id": party, "household_id": f"home-{party}", **profile}
            for party in party_ids
        ],
    }


def make_calls_with_vectors(vectors):
    """Build one phone interaction and its model reply for each summary vector."""
    call_defaults = {"party_id": "P", "channel": "PHONE", "transcript_text": ""}
    keys = [{"interaction_id": f"call-{i}"} for i in range(len(vectors))]
    return {
        "interactions": [key | call_defaults for key in keys],
        "model_replies": [
            key | {"summary_vector": vector} for key, vector in zip(keys, vectors)
        ],
    }


def make_at_risk_couple():
    """Build a two-person household in which party A is at risk of churning.

    A has a stalled claim, an expensive renewal and three calls with declining sentiment.
    B has an active policy with no risk signals.
    """

    def make_policy(party_id, status, premium, expiration_date):
        return {
            "policy_id": f"policy-{party_id}",
            "party_id": party_id,
            "line_of_business": "AUTO",
            "status": status,
            "premium_amount": premium,
            "effective_date": day(-342),
            "expiration_date": expiration_date,
        }

    def make_bill(party_id, status, days_ago, amount):
        return {
            "party_id": party_id,
            "policy_id": f"policy-{party_id}",
            "billing_status": status,
            "due_date": day(-days_ago),
            "amount_due": amount,
        }

    def make_call(days_ago, score, sentiment, resolution, topic):
        return {
            "interaction_id": f"call-{days_ago}",
            "party_id": "A",
            "channel": "PHONE",
            "direction": "INBOUND",
            "interaction_date": ago(days_ago),
            "sentiment_score": score,
            "sentiment": sentiment,
            "resolution": resolution,
            "topic": topic,
            "transcript_text": "Caller: Where is my claim?",
            "summary": "Asked after the claim.",
        }

    def make_web_visit(days, topic):
        return {
            "party_id": "A",
            "channel": "WEB",
            "interaction_date": ago(days),
            "topic": topic,
        }

    def make_party(party_id, first_name, date_of_birth, created_at):
        return {
            "party_id": party_id,
            "first_name": first_name,
            "last_name": "Quillfeather",
            "date_of_birth": date_of_birth,
            "created_at": created_at,
            "state": "CA",
            "household_id": "home",
        }

    reply = {
        "churn_signal": True,
        "competitor_mentioned": "Tolvane",
        "promised_callback": False,
    }
    return {
        "households": [{"household_id": "home", "state": "CA", "member_count": 2}],
        "parties": [
            make_party("A", "Ysolde", date(1978, 3, 14), datetime(2013, 7, 15)),
            make_party("B", "Brannock", date(1980, 11, 22), datetime(2015, 3, 10)),
        ],
        "policies": [
            make_policy("A", "PENDING_RENEWAL", 45900, day(23)),
            make_policy("B", "ACTIVE", 22000, date(2026, 1, 15)),
        ],
        "claims": [
            {
                "claim_id": "claim-A",
                "policy_id": "policy-A",
                "party_id": "A",
                "claim_type": "LIABILITY",
                "claim_status": "OPEN",
                "fault_indicator": "NOT_AT_FAULT",
                "report_date": day(-73),
                "reserve_amount": 85000,
                "paid_amount": 0,
            }
        ],
        "billing": [
            make_bill("A", "PAID", 180, 11475),
            make_bill("A", "PAID", 90, 11475),
            make_bill("A", "GRACE", 30, 11475),
            make_bill("B", "PAID", 15, 5500),
        ],
        "interactions": [
            make_call(68, "0.38", "NEUTRAL", "FOLLOW_UP", "CLAIM_STATUS"),
            make_call(41, "0.18", "NEGATIVE", "ESCALATED", "COMPLAINT"),
            make_call(9, "0.04", "NEGATIVE", "UNRESOLVED", "CANCELLATION_REQUEST"),
            make_web_visit(50, "RATE_COMPARISON"),
            make_web_visit(12, "RATE_COMPARISON"),
            make_web_visit(35, "CANCELLATION_PAGE"),
            make_web_visit(5, "CANCELLATION_PAGE"),
        ],
        "premium_quotes": [
            {
                "party_id": "A",
                "line_of_business": "AUTO",
                "quoted_premium": 32900,
                "quote_date": day(-8),
            }
        ],
        "model_replies": [
            {"interaction_id": "call-9", "raw_response": json.dumps(reply)}
        ],
    }


# Boundary values for every rule threshold, plus slightly malformed codes.
_BOUNDARY_DAY_OFFSETS = [
    -366,
    -365,
    -91,
    -90,
    -61,
    -60,
    -31,
    -30,
    -1,
    0,
    14,
    15,
    30,
    31,
    45,
    46,
    90,
    91,
]
_BOUNDARY_TIMESTAMPS = [
    ago(days, seconds=s) for days in (-2, 0, 1, 2, 7, 14, 30, 60) for s in (0, 1)
]
_EDGE_CASE_TEXTS = [
    "",
    "Thanks, thanks! Great... I will CALL   you, back.",
    "cancellation is not cancel_led; Zéphrane 🙂 or Tolvane?\nAwful, unacceptable.",
    'She said "moving", then\r\nsettled\\ it ',
    "roof damage, roof claim",
    "x" * 151,
    "é🙂 " * 70,
]
_EDGE_CASE_VALUES = {
    "first_name": ["Ysolde", " Ørn ", "", 'Al "Pip", Jr'],
    "last_name": ["Quillfeather", "  ", "Żak"],
    "state": ["FL", "LA", "TX", "fl", "??", ""],
    "postal_code": ["01001", "99999-0001"],
    "member_count": [0, 1, 2],
    "date_of_birth": [date(1970, 1, 1), date(2008, 12, 31), date(2009, 1, 1)],
    "email": [f"u{n}@post.example" for n in range(25)]
    + [" U1@Post.example ", "a@b@c.d", ""],
    "phone": [f"555-01{n:02d}" for n in range(40)] + ["(555) 0101", "none"],
    "created_at": [ago(days) for days in (-400, 0, 712, 713, 2000, 4383, 9000)],
    "line_of_business": [*LINES_OF_BUSINESS, "AUTO", "AUTO", "auto", " ", "BOAT"],
    "status": ["ACTIVE", "PENDING_RENEWAL", "PENDING_RENEWAL", "CANCELLED", "active"],
    "expiration_date": [
        day(n) for n in (-31, -30, -1, *[0, 14, 15, 30, 31, 45, 46, 90, 91] * 2)
    ],
    "premium_amount": ["1000.00", "1000.00", "333.33", "0", "-50.05", "9999999999.99"],
    "quoted_premium": ["849.99", "850.00", "0", "2000"],
    "claim_status": [
        "OPEN",
        "REOPENED",
        "DENIED",
        "DENIED",
        "CLOSED",
        "CLOSED",
        "open",
    ],
    "fault_indicator": ["AT_FAULT", "NOT_AT_FAULT"],
    "reserve_amount": ["200.00", "200.01"],
    "paid_amount": ["100.00"],
    "payment_method": ["ACH", "CHECK", "CARD"],
    "billing_status": ["PAID"] * 8 + ["GRACE", "PAST_DUE", "COLLECTIONS", "PAST_DUE "],
    "channel": [*CHANNELS, "PHONE", "PHONE", "PHONE", "WEB", "phone ", "FAX"],
    "direction": ["INBOUND", "INBOUND", "OUTBOUND"],
    "topic": ["CANCELLATION_PAGE", "RATE_COMPARISON", "FAQ", "COMPLAINT"] * 10
    + ["CANCELLATION_REQUEST"] * 4
    + ["DO_NOT_CONTACT"],
    "transcript_text": _EDGE_CASE_TEXTS,
    "summary": [*_EDGE_CASE_TEXTS, "?!", "Saw [RISK PAGE] and[RATE SHOCK]"],
    "sentiment": ["NEGATIVE", "POSITIVE"],
    "sentiment_score": ["0.3", "0.4", "0.45", "0.2999", "0.55", "1.2", "-0.1"],
    "resolution": ["RESOLVED", "ESCALATED", "UNRESOLVED"],
    "action_type": [*ACTION_TYPES, "*", "RETIRED"],
    "question": [
        "Roof ROOF damage?",
        "zéphrane",
        "???",
        "thanks and page",
        "nothing matches",
    ],
}


def make_edge_case_book(seed=11):
    """Build a small dataset with boundary values, nulls, duplicates and orphaned records.

    Keys are skewed: one party has a third of all activity, and one household has a third of
    the parties.
    """
    rng = random.Random(seed)
    row_counts = {
        "households": 30,
        "parties": 60,
        "policies": 180,
        "claims": 90,
        "billing": 240,
        "interactions": 600,
        "premium_quotes": 180,
        "model_replies": 900,
        "action_log": 45,
        "action_requests": 240,
        "agent_questions": 25,
    }
    table_by_primary_key = {
        next(iter(TABLE_COLUMNS[table])): table for table in row_counts
    }

    def make_value(column, dtype):
        parent_table = table_by_primary_key.get(column.removeprefix("related_"))
        if parent_table:
            row_id = (
                1
                if rng.random() < 1 / 3
                else rng.randint(1, row_counts[parent_table] + 2)
            )
            return f"{parent_table}-{row_id:04d}"
        if column == "raw_response":
            return _make_edge_case_reply(rng)
        if dtype == "array<float>":
            return _make_edge_case_vector(rng)
        defaults = {
            "date": list(map(day, _BOUNDARY_DAY_OFFSETS)),
            "timestamp_ntz": _BOUNDARY_TIMESTAMPS,
            "string": ["text"],
        }
        return rng.choice(_EDGE_CASE_VALUES.get(column) or defaults.get(dtype, [0, 7]))

    def make_row(table, row_id):
        (key, key_type), *other_columns = TABLE_COLUMNS[table].items()
        required = {"policy_id", "interaction_id", "action_type", "question"}
        if table not in ("premium_quotes", "agent_questions"):
            required.add("party_id")
        null_rate = 0.4 if table == "agent_questions" else 0.08
        values = {
            column: (
                make_value(column, dtype)
                if column in required or rng.random() > null_rate
                else None
            )
            for column, dtype in other_columns
        }
        return {
            key: row_id if key_type == "bigint" else f"{table}-{row_id:04d}",
            **values,
        }

    book = {
        table: [make_row(table, n) for n in range(1, count + 1)]
        for table, count in row_counts.items()
    }
    for table in ("billing", "interactions", "premium_quotes", "action_requests"):
        book[table] += rng.choices(book[table], k=20)
        rng.shuffle(book[table])

    book["staged_lines"] = []
    for table in RAW_TABLES:
        upserts = [
            make_row(table, rng.randint(1, row_counts[table] + 9))
            for _ in range(row_counts[table] // 3)
        ]
        lines = [
            "HEADER",
            "",
            "  ",
            *(_make_edge_case_line(rng, r.values()) for r in upserts),
        ]
        book["staged_lines"] += [
            {
                "target_table": table,
                "file_name": f"{table} +1.csv",
                "line_no": i,
                "line_text": line,
            }
            for i, line in enumerate(lines, start=1)
        ]
    book["staged_lines"] += [
        {
            "target_table": "claims",
            "file_name": "bare.csv",
            "line_no": 1,
            "line_text": "HEADER",
        },
        {
            "target_table": "weather",
            "file_name": "other.csv",
            "line_no": 2,
            "line_text": "1,2",
        },
    ]
    return book


def _make_edge_case_reply(rng):
    flags = [False] * 6 + [True, "true", "false", None, "unclear"]
    reply = {
        "sentiment_score": rng.choice([0.5, "0.25", 72, "low"]),
        "primary_intent": rng.choice(["claim", "Claim", "é", None, 7]),
        "churn_signal": rng.choice(flags),
        "complaint_flag": rng.choice(flags),
        "promised_callback": rng.choice([True, *flags]),
        "competitor_mentioned": rng.choice(
            [None] * 6 + ["null", "", " ", "Zéph", " zéph "]
        ),
        "key_quote": rng.choice(_EDGE_CASE_TEXTS),
    }
    templates = ["{}"] * 6 + [
        "```json\n{}\n```",
        "See ```{}``` now",
        "```json {}",
        "{} more",
        "[{}]",
    ]
    return rng.choice(templates).format(json.dumps(reply))


def _make_edge_case_vector(rng):
    invalid = [
        [0.0] * 16,
        [1.0] * 15,
        [float("nan")] * 16,
        [float("inf")] * 16,
        [None] * 16,
    ]
    if rng.random() < 0.3:
        return rng.choice([*invalid, *[[1.0] * 16, [4.0] * 16] * 3])
    return [rng.gauss(0.3, 1) for _ in range(16)]


def _make_edge_case_line(rng, values):
    def format_field(value):
        if value is None:
            return rng.choice(["", "NULL", " null ", '""', '"NULL"'])
        text = " ".join(str(value).splitlines())
        if rng.random() < 0.01:
            text = rng.choice(["2026-02-30", "1e3", "99999999999999999999999", ""])
        if "," in text or '"' in text or rng.random() < 0.1:
            text = '"' + text.replace('"', '""') + '"'
        return rng.choice(["{}", "{}", "  {} "]).format(text)

    line = ",".join(map(format_field, values))
    return rng.choice(
        [line] * 12 + [line + ",extra", line + ',"cut', line.rpartition(",")[0]]
    )
