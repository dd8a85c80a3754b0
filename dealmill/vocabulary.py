"""Business labels and thresholds. Feed values must match these labels exactly to be counted."""

# Sales stages, in the order a deal passes through them.
OPEN_STAGES = ("Prospecting", "Discovery", "Qualification", "Proposal", "Negotiation")
WON_STAGE = "Closed Won"
LOST_STAGE = "Closed Lost"
CLOSED_STAGES = (WON_STAGE, LOST_STAGE)

# Forecast categories in descending order of confidence, and the weights applied to their open amounts.
FORECAST_CATEGORIES = ("Closed", "Commit", "Best Case", "Pipeline", "Omitted")
FORECAST_WEIGHTS = {"Commit": 0.90, "Best Case": 0.50, "Pipeline": 0.20}

# Maximum headcount for each account segment. Larger and unknown sizes fall into LARGEST_SEGMENT.
SEGMENT_LIMITS = {"SMB": 200, "Mid-Market": 2000}
LARGEST_SEGMENT = "Enterprise"

# Lead statuses that count as marketing-qualified and as sales-qualified.
MQL_STATUSES = ("MQL", "SQL", "Converted")
SQL_STATUSES = ("SQL", "Converted")

# Engagement tiers, from highest to lowest usage.
TIERS = ("Power User", "Regular", "Occasional", "Rare")

# Call topic measures and the tracker categories that each counts.
TOPIC_CATEGORIES = {
    "competitor_mentions": ("Competitor",),
    "pricing_mentions": ("Pricing", "Discount", "Budget"),
    "risk_mentions": ("Risk",),
    "buying_signal_mentions": ("Buying Signal",),
    "objection_mentions": ("Objection",),
    "security_mentions": ("Security",),
    "technical_mentions": ("Technical",),
}

# Stakeholder measures and the contact role that each counts.
STAKEHOLDER_ROLES = {
    "champion_count": "Champion",
    "economic_buyer_count": "Economic Buyer",
    "technical_evaluator_count": "Technical Evaluator",
    "executive_sponsor_count": "Executive Sponsor",
    "blocker_count": "Blocker",
}

# Marketing activity types.
ACTIVITY_TYPES = (
    "Form Fill",
    "Email Open",
    "Email Click",
    "Webinar Registration",
    "Webinar Attended",
    "Content Download",
    "Page Visit",
    "Ad Click",
    "Unsubscribe",
    "Email Bounce",
)

# Marketing measures and the activity type that each counts.
TOUCH_TYPES = {
    "form_fills": "Form Fill",
    "email_clicks": "Email Click",
    "webinars_attended": "Webinar Attended",
    "content_downloads": "Content Download",
}

# Usage measures and the product feature or action that each counts.
TRACKED_FEATURES = {
    "api_events": "API",
    "report_events": "Reports",
    "dashboard_events": "Dashboard Builder",
    "integration_events": "Integrations",
    "automation_events": "Workflow Automation",
    "export_events": "Data Export",
}
TRACKED_ACTIONS = {"create_actions": "create", "view_actions": "view"}

# Dashboard log measures and the action that each counts.
WORKBOOK_ACTIONS = {
    "views": "view",
    "explores": "explore",
    "exports": "export",
    "schedules": "schedule",
    "embed_views": "embed_view",
}

# Placeholder addresses that forms submit when no email is provided.
PLACEHOLDER_EMAILS = ("nobody@nowhere.invalid",)
