"""Rule-based outreach emails: select an opening and a reason for each account and render configurable templates."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, elt, isnotnull, lit, when

from dealmill.functions.columns import named
from dealmill.functions.labels import first_matching_label
from dealmill.functions.text import fill_template, format_dollars


@dataclass(frozen=True)
class Templates:
    """Templates for each part of an email.

    Any template may use the placeholders ``{name}``, ``{industry}``, ``{stage}``, ``{amount}``,
    ``{next_step}``, ``{tier}``, ``{active_users}``, ``{lead_email}`` and ``{campaign}``. A null value
    is replaced by its entry in ``fallbacks``, or by "unknown" if it has none.
    """

    greeting: str = "Dear {name} team,"
    pleasantry: str = "I trust the quarter is treating you well."
    deal_opening: str = (
        "Our latest project with {name} stands at the {stage} stage and comes to {amount}."
    )
    usage_opening: str = (
        "In its last active month, {name} had {active_users} people in our product (tier: {tier})."
    )
    lead_opening: str = "We were glad to hear from {lead_email} through {campaign}."
    account_opening: str = (
        "We work with firms in {industry}, and {name} caught our eye."
    )
    next_step_reason: str = (
        "When we last spoke we agreed on this, and I would like to pick it up: {next_step}"
    )
    interest_reason: str = (
        "Your team sounded ready to move ahead, and I want to make that easy."
    )
    concern_reason: str = (
        "Some concerns came up on our last call, and they deserve a proper answer."
    )
    trend_reason: str = "We now have several months of your usage to look at together."
    general_reason: str = "I would like to learn what is on your plate this year."
    meeting_request: str = "Do you have twenty minutes for a call in the coming days?"
    sign_off: str = "Kind regards,\n[sender]"
    no_information: str = (
        "The warehouse has no information on this account, so no email was drafted."
    )
    fallbacks: Mapping[str, str] = field(
        default_factory=lambda: {
            "industry": "many fields",
            "stage": "current",
            "amount": "a sum still to be agreed",
            "lead_email": "a colleague of yours",
            "campaign": "one of our campaigns",
        }
    )


DEFAULT_TEMPLATES = Templates()

# The placeholders reported in ``opening_facts`` for each opening rule.
_OPENING_PLACEHOLDERS = {
    1: ("name", "stage", "amount"),
    2: ("name", "tier", "active_users"),
    3: ("lead_email", "campaign"),
    4: ("name", "industry"),
}
_UNKNOWN = "unknown"


def opening_rule() -> Column:
    """Select the opening: 1 the top deal, 2 product usage, 3 the top lead, or 4 the account only."""
    rules = {
        1: isnotnull("top_deal.opp_id"),
        2: isnotnull("usage_month"),
        3: isnotnull("top_lead.lead_id"),
    }
    return first_matching_label(rules, 4)


def reason_rule() -> Column:
    """Select the outreach reason: 1 agreed next step, 2 buying signals, 3 concerns in the latest call, 4 usage trend, or 5 general."""
    rules = {
        1: col("top_deal.next_step") != "",
        2: col("top_deal.buying_signal_mentions") > 0,
        3: (col("latest_call.risk_mentions") > 0)
        | (col("latest_call.objection_mentions") > 0),
        4: isnotnull("usage_trend_pct"),
    }
    return first_matching_label(rules, 5)


def draft(highlights: DataFrame, templates: Templates = DEFAULT_TEMPLATES) -> DataFrame:
    """Draft an email for each row of ``account_highlights``, and report the rules and opening values used.

    An account without a name gets the status ``no_context`` and the ``no_information`` notice instead.
    """
    placeholders = _placeholder_columns()
    template_values = {
        name: coalesce(value, lit(templates.fallbacks.get(name, _UNKNOWN)))
        for name, value in placeholders.items()
    }

    def render(template: str) -> Column:
        return fill_template(template, template_values)

    def concat_values(names: Iterable[str]) -> Column:
        return concat_ws(
            "|", *(coalesce(placeholders[name], lit(_UNKNOWN)) for name in names)
        )

    openings = (
        templates.deal_opening,
        templates.usage_opening,
        templates.lead_opening,
        templates.account_opening,
    )
    reasons = (
        templates.next_step_reason,
        templates.interest_reason,
        templates.concern_reason,
        templates.trend_reason,
        templates.general_reason,
    )
    paragraphs = [
        render(templates.greeting),
        render(templates.pleasantry),
        elt(col("opening_rule"), *map(render, openings)),
        elt(col("reason_rule"), *map(render, reasons)),
        render(templates.meeting_request),
        render(templates.sign_off),
    ]
    has_name = col("name") != ""
    rules = {
        "opening_rule": when(has_name, opening_rule()),
        "reason_rule": when(has_name, reason_rule()),
    }
    return highlights.withColumns(rules).select(
        *named(
            account_id="account_id",
            status=first_matching_label({"drafted": has_name}, "no_context"),
            opening_rule="opening_rule",
            opening_facts=elt(
                col("opening_rule"), *map(concat_values, _OPENING_PLACEHOLDERS.values())
            ),
            reason_rule="reason_rule",
            email_text=when(has_name, concat_ws("\n\n", *paragraphs)).otherwise(
                templates.no_information
            ),
        )
    )


def _placeholder_columns() -> dict[str, Column]:
    return {
        "name": col("name"),
        "industry": col("industry"),
        "stage": col("top_deal.stage"),
        "amount": format_dollars(col("top_deal.amount")),
        "next_step": col("top_deal.next_step"),
        "tier": col("engagement_tier"),
        "active_users": col("active_users").cast("string"),
        "lead_email": col("top_lead.email"),
        "campaign": col("top_lead.first_campaign_name"),
    }
