"""Canonical product event types and the aliases that source systems use for them."""

from collections.abc import Mapping
from typing import NamedTuple


class EventType(NamedTuple):
    """A type of user action. Core events are those that deliver value to the customer."""

    name: str
    category: str
    is_core: bool
    sort_order: int
    other_spellings: tuple[str, ...] = ()


# Maps each raw event name (exact match) to its event type.
Spellings = Mapping[str, EventType]

LOGIN = "login"
DEAL_CATEGORY = "Pipeline Management"
AUTOMATION_CATEGORY = "Workflow Automation"

# Tracked event types in report order. Name matching is exact and case-sensitive.
EVENT_TYPES = (
    EventType(
        LOGIN, "Authentication", False, 10, ("Login", "user_login", "USER_LOGIN")
    ),
    EventType("create_deal", DEAL_CATEGORY, True, 20, ("Create_Deal", "CREATE_DEAL")),
    EventType(
        "log_activity", "Activity Logging", True, 30, ("Log_Activity", "LOG_ACTIVITY")
    ),
    EventType(
        "move_deal_stage",
        DEAL_CATEGORY,
        True,
        40,
        ("Move_Deal_Stage", "MOVE_DEAL_STAGE"),
    ),
    EventType(
        "enable_automation",
        AUTOMATION_CATEGORY,
        True,
        50,
        ("Enable_Automation", "ENABLE_AUTOMATION"),
    ),
    EventType(
        "view_dashboard", "Reporting", False, 60, ("ViewDashboard", "VIEW_DASHBOARD")
    ),
    EventType(
        "invite_user", "Collaboration", False, 70, ("Invite_User", "INVITE_USER")
    ),
)
UNMAPPED = EventType("unmapped", "Unmapped", False, 999)

# Abbreviated category labels used in the event type dimension for display on charts.
SHORT_CATEGORIES = {
    DEAL_CATEGORY: "Pipeline Mgmt",
    AUTOMATION_CATEGORY: "Workflow Auto.",
}

# Authentication event names, lower-cased for case-insensitive matching.
AUTH_NAMES = ("login", "user_login")

# Maps each feature tracked per account to its usage flag column.
FEATURE_FLAGS = {
    "create_deal": "has_created_deal",
    "log_activity": "has_logged_activity",
    "move_deal_stage": "has_moved_stage",
    "enable_automation": "has_enabled_automation",
    "view_dashboard": "has_viewed_dashboard",
    "invite_user": "has_invited_user",
}

TYPE_BY_SPELLING = {
    spelling: event
    for event in EVENT_TYPES
    for spelling in (event.name, *event.other_spellings)
}
CORE_NAMES = tuple(event.name for event in EVENT_TYPES if event.is_core)
