from datetime import date, datetime, timedelta

import pytest

from dealmill.models import collaboration
from dealmill.models.snapshot import Snapshot
from dealmill.models.staging import CLEANERS
from tests.rows import make_call, make_deal
from tests.support import AS_OF, assert_same_frames, make_df, make_snapshot, values


@pytest.mark.parametrize("feed", CLEANERS)
def test_cleaning_is_idempotent(spark, datasets, feed):
    cleaned_df = Snapshot.from_folder(spark, datasets["awkward"]).staged(feed)
    assert_same_frames(CLEANERS[feed](cleaned_df, AS_OF), cleaned_df)


def test_invalid_deals_are_filtered_before_deduplication(spark):
    older = make_deal(1, name="older", created_at=datetime(2024, 1, 1))
    newer = make_deal(
        1, name="newer", created_at=datetime(2024, 2, 1), close_date=date(2023, 1, 1)
    )
    no_close_date = make_deal(2, close_date=None)
    cleaned_df = make_snapshot(
        spark, opportunities=[newer, older, no_close_date]
    ).staged("opportunities")
    assert values(cleaned_df, "name") == ["older"]


def test_deal_deduplication_breaks_ties_on_raw_values(spark):
    records = [
        make_deal(1, amount=5),
        make_deal(1, amount=None),
        make_deal(1, amount=-9),
    ]
    assert values(
        make_snapshot(spark, opportunities=records).staged("opportunities"), "amount"
    ) == [9]


def test_clamps_out_of_range_values_and_preserves_nulls(spark):
    snapshot = make_snapshot(
        spark,
        opportunities=[
            make_deal(i, days_in_stage=days) for i, days in enumerate([-3, 400, None])
        ],
        calls=[
            make_call(i, talk_ratio_rep=ratio)
            for i, ratio in enumerate([-0.1, 1.3, float("nan"), None])
        ],
    )
    assert values(snapshot.staged("opportunities"), "days_in_stage") == [None, 0, 365]
    assert values(snapshot.staged("calls"), "talk_ratio_rep") == [None, 0.0, 1.0, 1.0]


def test_malformed_email_is_set_to_null_without_dropping_row(spark):
    leads = [
        {"lead_id": i, "email": email} for i, email in enumerate(["a.b", "@", None])
    ]
    assert values(make_snapshot(spark, leads=leads).staged("leads"), "email") == [
        None,
        None,
        "@",
    ]


def test_as_of_cutoff_is_inclusive(spark):
    timestamps = [AS_OF, AS_OF + timedelta(microseconds=1), None]
    calls = [
        make_call(i, call_date=timestamp) for i, timestamp in enumerate(timestamps)
    ]
    assert values(make_snapshot(spark, calls=calls).staged("calls"), "call_id") == [0]


def test_as_of_cutoff_defaults_to_current_time(spark):
    calls = [
        make_call(offset, call_date=datetime.now() + timedelta(days=offset))
        for offset in (-2, 2)
    ]
    assert values(
        CLEANERS["calls"](make_snapshot(spark, calls=calls).raw["calls"]), "call_id"
    ) == [-2]


def test_chat_feeds_are_cleaned(spark):
    # All channels and messages are synthetic test data.
    channels = make_df(
        spark,
        "channel_id bigint, channel_name string",
        [(1, ""), (1, ""), (2, None), (None, "x")],
    )
    past = datetime(2024, 1, 1)
    future = datetime(2030, 1, 1)
    messages = make_df(
        spark,
        "message_id bigint, channel_id bigint, response_time_minutes bigint, sent_at timestamp_ntz",
        [(1, 9, -4, past), (2, None, 1, past), (3, 9, 1, future), (4, 9, 1, None)],
    )
    assert values(collaboration.clean_chat_channels(channels)) == [(1, ""), (1, "")]
    assert values(collaboration.clean_chat_messages(messages, AS_OF)) == [
        (1, 9, 4, past)
    ]
