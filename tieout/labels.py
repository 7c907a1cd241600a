"""Label values used in the tables. They are always compared by exact match."""

# The two parties that report each trade.
BROKER = "broker"
EXCHANGE = "exchange"
SOURCES = (BROKER, EXCHANGE)

# Direction of a trade.
BUY = "BUY"
SELL = "SELL"
SIDES = (BUY, SELL)

# Outcomes of the comparison. All except MATCHED are break types.
MATCHED = "MATCHED"
PRICE_MISMATCH = "PRICE_MISMATCH"
QTY_MISMATCH = "QTY_MISMATCH"
PRICE_AND_QTY_MISMATCH = "PRICE_AND_QTY_MISMATCH"
MISSING_FROM_EXCHANGE = "MISSING_FROM_EXCHANGE"
MISSING_FROM_BROKER = "MISSING_FROM_BROKER"
MISMATCH_TYPES = (PRICE_MISMATCH, QTY_MISMATCH, PRICE_AND_QTY_MISMATCH)
MISSING_TYPES = (MISSING_FROM_EXCHANGE, MISSING_FROM_BROKER)
BREAK_TYPES = MISMATCH_TYPES + MISSING_TYPES

# Categories of the break report.
MISMATCH_CATEGORY = "PRICE/QTY"
MISSING_CATEGORY = "MISSING"

# Priorities, most urgent first.
HIGH = "HIGH"
MEDIUM = "MEDIUM"
LOW = "LOW"
PRIORITIES = (HIGH, MEDIUM, LOW)

# Health grades for a match rate.
GOOD = "GOOD"
WARNING = "WARNING"
CRITICAL = "CRITICAL"
HEALTH_GRADES = (GOOD, WARNING, CRITICAL)

# Status of a log entry. UNASSIGNED is shown for a break with no log entry and is never stored.
OPEN = "OPEN"
IN_PROGRESS = "IN_PROGRESS"
RESOLVED = "RESOLVED"
UNASSIGNED = "UNASSIGNED"

# Statuses in the SLA report.
MET = "MET"
BREACHED = "BREACHED"
ON_TRACK = "ON_TRACK"

# Urgency bands of the work queue, in addition to BREACHED.
NOT_LOGGED = "NOT_LOGGED"
DUE_SOON = "DUE_SOON"
ON_TIME = "ON_TIME"

# Actions the desk can take on a break, and the marker that an escalation adds to the note.
OWN = "OWN"
RESOLVE = "RESOLVE"
ESCALATE = "ESCALATE"
ACTION_TYPES = (OWN, RESOLVE, ESCALATE)
ESCALATION_MARK = "[ESCALATED]"

# Levels of the daily alert.
ACTION_REQUIRED = "ACTION REQUIRED"
BREAKS_DETECTED = "Breaks Detected"
ALL_CLEAR = "All Clear"

# Freshness of a feed.
FRESH = "pass"
AGEING = "warn"
STALE = "error"
