"""Factories for minimal valid feed rows, with per-test field overrides."""

from datetime import date, datetime


def make_deal(opp_id: int, **fields: object) -> dict:
    defaults = {
        "account_id": 1,
        "created_date": date(2024, 1, 1),
        "close_date": date(2024, 3, 1),
    }
    return {"opp_id": opp_id, **defaults, **fields}


def make_open_deal(opp_id: int, **fields: object) -> dict:
    return make_deal(
        opp_id, **{"is_closed": False, "is_won": False, "stage": "Discovery", **fields}
    )


def won_deal(opp_id: int, **fields: object) -> dict:
    return make_deal(
        opp_id, **{"is_closed": True, "is_won": True, "stage": "Closed Won", **fields}
    )


def lost_deal(opp_id: int, **fields: object) -> dict:
    return make_deal(
        opp_id, **{"is_closed": True, "is_won": False, "stage": "Closed Lost", **fields}
    )


def make_stage_entry(
    opp_id: int, entered_at: datetime, stage: str = "Discovery", **fields: object
) -> dict:
    return {
        "stage_history_id": 1,
        "opp_id": opp_id,
        "stage": stage,
        "entered_at": entered_at,
        **fields,
    }


def make_call(call_id: int, **fields: object) -> dict:
    return {"call_id": call_id, "call_date": datetime(2024, 2, 1), **fields}


def make_tracker(
    tracker_id: int, call_id: int, category: str, mention_count: int = 1
) -> dict:
    category_fields = {"tracker_name": category, "tracker_category": category}
    return {
        "tracker_id": tracker_id,
        "call_id": call_id,
        **category_fields,
        "mention_count": mention_count,
    }


def touch(
    activity_id: int, lead_id: int, campaign_id: int | None, day: int, **fields: object
) -> dict:
    ids = {"activity_id": activity_id, "lead_id": lead_id, "campaign_id": campaign_id}
    return {**ids, "activity_date": datetime(2024, 1, day), **fields}


def events(
    account_id: int | None, month: int, count: int, features: int = 1, users: int = 1
) -> list[dict]:
    """Build ``count`` events for an account in the given month of 2024, assigning features and users round-robin."""
    return [
        {
            "event_id": ((account_id or 0) * 100 + month) * 1000 + i,
            "product_user_id": i % users,
            "account_id": account_id,
            "feature": f"feature {i % features}",
            "event_timestamp": datetime(2024, month, 15),
        }
        for i in range(count)
    ]
