"""The retention team's business rules: thresholds, scoring weights and labels."""

from holdfast.functions.expressions import Bands

RECENT_DAYS = 30
ACTIVE_DAYS = 90
# Sentinel for "days since" columns when the event never occurred and a number is required.
NO_ACTIVITY_DAYS = 999

CASE_PRIORITY_SCORES = {"High": 3, "Medium": 2, "Low": 1}

NEW_CUSTOMER_DAYS = 90
TENURE_SEGMENTS = Bands(
    "<=",
    [(NEW_CUSTOMER_DAYS, "New"), (365, "Established"), (730, "Loyal")],
    "Long-term",
)

HIGH_RISK_SCORE = 60
AT_RISK_SCORE = 40
RISK_SEGMENTS = Bands(
    ">=",
    [(HIGH_RISK_SCORE, "High Risk"), (AT_RISK_SCORE, "Medium Risk"), (20, "Low Risk")],
    "Minimal Risk",
)

# The four churn risk components. Each takes the points of the first matching condition, or the default.
RISK_POINTS = {
    "tenure_points": (
        [
            ("tenure_days <= 90", 25),
            ("tenure_days <= 180", 15),
            ("tenure_days <= 365", 10),
        ],
        5,
    ),
    "inactivity_points": (
        [
            ("days_since_last_transaction <= 30", 0),
            ("days_since_last_transaction <= 60", 10),
            ("days_since_last_transaction <= 90", 15),
            ("days_since_last_transaction IS NOT NULL", 25),
        ],
        30,
    ),
    "complaint_points": (
        [
            ("open_support_cases > 0", 25),
            ("high_priority_cases > 0", 15),
            ("total_support_cases > 3", 10),
        ],
        0,
    ),
    "digital_points": (
        [("total_digital_sessions = 0", 10), ("is_digitally_active", 0)],
        20,
    ),
}

# Engagement health score components: count column -> (points per unit, maximum points).
HEALTH_POINTS = {
    "total_transactions": (4, 20),
    "total_digital_sessions": (3, 30),
    "transactions_last_30d": (25, 25),
    "sessions_last_30d": (25, 25),
}

# Categorical encodings for the feature table; unknown values and nulls map to 0.
GENDER_CODES = {"male": 1, "female": 2}
CUSTOMER_TYPE_CODES = {"individual": 1, "company": 2}
REGIONS = {
    "gcc": ("UAE", "Saudi Arabia", "Kuwait"),
    "western": ("USA", "UK", "Canada"),
    "south_asia": ("India", "Pakistan"),
}
REGION_CODES = {
    territory: code
    for code, members in enumerate(REGIONS.values(), 1)
    for territory in members
}

TENURE_RISK = Bands("<=", [(90, 4), (180, 3), (365, 2)], 1)
INACTIVITY_RISK = Bands(">", [(90, 4), (60, 3), (30, 2)], 1)
NEVER_TRANSACTED_RISK = 5
