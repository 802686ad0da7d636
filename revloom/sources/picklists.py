"""Accepted picklist values from the source systems. Comparisons are case- and whitespace-sensitive."""

ACCOUNT_TYPES = ("Customer", "Prospect", "Partner", "Reseller")
STAGED_ACCOUNT_TYPES = (*ACCOUNT_TYPES, "Competitor", "Other")

WON_STAGE = "Closed Won"
CLOSED_STAGES = (WON_STAGE, "Closed Lost")
STAGES = (
    "Prospecting",
    "Qualification",
    "Needs Analysis",
    "Value Proposition",
    "Decision Makers",
    "Perception Analysis",
    "Proposal/Price Quote",
    "Negotiation/Review",
    *CLOSED_STAGES,
)

CONTRACT_STATUSES = ("Activated", "Signed", "Draft", "Expired", "Terminated")
REVENUE_STATUSES = ("Activated", "Signed")

TICKET_PRIORITIES = ("Low", "Medium", "High", "Urgent")
TICKET_STATUSES = ("Open", "In Progress", "Resolved", "Closed")
OPEN_TICKET_STATUSES = ("Open", "In Progress")
