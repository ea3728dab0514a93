"""Exceptions caused by invalid data. These failures are not transient, so jobs never retry them."""


class DataError(Exception):
    """The input or a stored table violates one of the job's validation rules."""


class ColumnError(DataError):
    """A table is missing a required column or has ambiguous column names."""


class RejectedDeliveryError(DataError):
    """A delivery contains invalid sales records."""


class FailedStageError(DataError):
    """A stage found ``count`` validation failures in strict mode."""

    def __init__(self, stage: str, count: int, faults: str = "bad rows"):
        super().__init__(f"Stage {stage} failed with {count} {faults}")
        self.stage = stage
        self.count = count


class DuplicateKeyError(DataError):
    """A batch contains duplicate values for a unique key."""


class AuditError(DataError):
    """A stored table violates an audit rule."""


class CorruptTableError(DataError):
    """A table's stored data is unreadable."""
