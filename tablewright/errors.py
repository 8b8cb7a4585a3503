"""Exceptions raised when data is rejected. Invalid configuration raises ``ValueError``."""


class WriteRejectedError(Exception):
    """A write was rejected, leaving existing data unchanged."""


class KeyViolationError(WriteRejectedError):
    """Rows have null keys, or duplicate keys with no rule to resolve them."""


class ContractViolationError(WriteRejectedError):
    """A model's columns do not match its table's declared schema."""


class SchemaChangeError(WriteRejectedError):
    """A batch's schema differs from the target's in a way the schema change policy forbids."""


class LossyCastError(WriteRejectedError):
    """Casting a value to the existing column type would change it."""


class OutOfOrderRunError(WriteRejectedError):
    """A run predates one already recorded in the history."""


class IncompatibleTargetError(WriteRejectedError):
    """The target relation is not a table type that the operation supports."""


class InvalidSeedError(WriteRejectedError):
    """A CSV seed file cannot be loaded as a keyed table."""
