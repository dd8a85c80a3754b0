"""Data quality rules for the raw feeds and the marts."""

from dataclasses import dataclass

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class Rule:
    """A constraint on one or more comma-separated columns. A relationship also names its parent table and key."""

    kind: str
    table: str
    column: str
    parent: str | None = None
    parent_column: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in (NOT_NULL, UNIQUE, RELATIONSHIPS):
            raise ValueError(f"unknown kind of rule: {self.kind!r}")
        if self.kind == RELATIONSHIPS and not (self.parent and self.parent_column):
            raise ValueError(f"{self.name} needs a parent table and column")

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.table}.{self.column}"


def _primary_key_rules(table: str, column: str) -> tuple[Rule, Rule]:
    return Rule(NOT_NULL, table, column), Rule(UNIQUE, table, column)


# Deal IDs and product user IDs have duplicates by design, so neither has a uniqueness rule.
RULES = (
    *_primary_key_rules("accounts", "account_id"),
    Rule(RELATIONSHIPS, "opportunities", "account_id", "accounts", "account_id"),
    *_primary_key_rules("stage_history", "stage_history_id"),
    *_primary_key_rules("contacts", "contact_id"),
    Rule(RELATIONSHIPS, "contacts", "account_id", "accounts", "account_id"),
    *_primary_key_rules("contact_roles", "contact_role_id"),
    *_primary_key_rules("leads", "lead_id"),
    *_primary_key_rules("calls", "call_id"),
    *_primary_key_rules("call_trackers", "tracker_id"),
    Rule(RELATIONSHIPS, "call_trackers", "call_id", "calls", "call_id"),
    *_primary_key_rules("campaigns", "campaign_id"),
    *_primary_key_rules("lead_activities", "activity_id"),
    Rule(RELATIONSHIPS, "lead_activities", "lead_id", "leads", "lead_id"),
    Rule(NOT_NULL, "product_users", "product_user_id"),
    Rule(RELATIONSHIPS, "product_users", "account_id", "accounts", "account_id"),
    *_primary_key_rules("product_events", "event_id"),
)

# Primary key rules for the entity tables. A violation would drop or duplicate rows in the marts.
ENTITY_KEY_RULES = tuple(
    rule
    for rule in RULES
    if rule.kind != RELATIONSHIPS
    and rule.table in ("accounts", "contacts", "leads", "calls", "campaigns")
)

MART_RULES = (
    *_primary_key_rules("dim_accounts", "account_id"),
    *_primary_key_rules("dim_reps", "owner_id"),
    *_primary_key_rules("fct_calls", "call_id"),
    Rule(RELATIONSHIPS, "fct_calls", "account_id", "dim_accounts", "account_id"),
    Rule(RELATIONSHIPS, "fct_calls", "owner_id", "dim_reps", "owner_id"),
    Rule(RELATIONSHIPS, "fct_calls", "opp_id", "fct_opportunities", "opp_id"),
    *_primary_key_rules("fct_funnel", "lead_id"),
    Rule(
        RELATIONSHIPS,
        "fct_funnel",
        "converted_account_id",
        "dim_accounts",
        "account_id",
    ),
    Rule(
        RELATIONSHIPS, "fct_funnel", "converted_opp_id", "fct_opportunities", "opp_id"
    ),
    *_primary_key_rules("fct_opportunities", "opp_id"),
    Rule(
        RELATIONSHIPS, "fct_opportunities", "account_id", "dim_accounts", "account_id"
    ),
    Rule(RELATIONSHIPS, "fct_opportunities", "owner_id", "dim_reps", "owner_id"),
    Rule(NOT_NULL, "fct_product_usage", "account_id"),
    Rule(UNIQUE, "fct_product_usage", "account_id,usage_month"),
    Rule(
        RELATIONSHIPS, "fct_product_usage", "account_id", "dim_accounts", "account_id"
    ),
)

# A violation of these rules would cause double counting in aggregates over the mart.
MART_KEY_RULES = tuple(rule for rule in MART_RULES if rule.kind == UNIQUE)

WORKBOOK_KEY_RULES = _primary_key_rules("bi_workbooks", "workbook_id")
OPTIONAL_FEED_RULES = (
    *_primary_key_rules("bi_usage", "event_id"),
    Rule(RELATIONSHIPS, "bi_usage", "workbook_id", "bi_workbooks", "workbook_id"),
    *WORKBOOK_KEY_RULES,
    *_primary_key_rules("chat_channels", "channel_id"),
    *_primary_key_rules("chat_messages", "message_id"),
    Rule(RELATIONSHIPS, "chat_messages", "channel_id", "chat_channels", "channel_id"),
)
