"""Exceptions for user-correctable errors, such as invalid input or jobs run out of order."""

from collections.abc import Mapping


class JobError(Exception):
    """Base class for user-correctable job errors."""


class FeedError(JobError):
    """A feed can't be loaded as delivered."""


class FeedDriftError(FeedError):
    """Drift validation failed, so all feeds keep their previous load. ``drifts`` has details by feed or column."""

    def __init__(self, drifts: Mapping[str, str]) -> None:
        super().__init__(
            "too unlike the last load: "
            + ", ".join(f"{name} ({reason})" for name, reason in drifts.items())
        )
        self.drifts = drifts


class NotPublishedError(JobError, KeyError):
    """A required table has not been published by an upstream job."""


class RecordTooLargeError(JobError):
    """A nested record would exceed the row size limit."""


class MissingEventCountsError(JobError):
    """A usage mart is missing the event counts required for incremental merges."""


class SnapshotError(JobError):
    """A snapshot is incompatible with the target history table."""


class StreamEndedError(JobError):
    """A stream has been finalized and no longer accepts rows."""


class QualityGateError(JobError):
    """Blocking rules failed, so the marts were not updated. ``failures`` maps rule names to violation counts."""

    def __init__(self, failures: Mapping[str, int]) -> None:
        super().__init__(
            "blocked by "
            + ", ".join(f"{name} ({count})" for name, count in failures.items())
        )
        self.failures = failures


class MartCheckError(JobError):
    """Marts failed blocking rules but remain published. ``failures`` maps rule names to violation counts."""

    def __init__(self, failures: Mapping[str, int]) -> None:
        super().__init__(
            "the marts fail "
            + ", ".join(f"{name} ({count})" for name, count in failures.items())
        )
        self.failures = failures
