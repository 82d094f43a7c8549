"""Exceptions raised by shipseal jobs."""


class ShipsealError(Exception):
    """Base exception that lets callers distinguish expected job failures from unexpected errors."""


class SigningKeyError(ShipsealError):
    """Key metadata, a private key or a certificate is missing, ambiguous or unreadable."""


class ConstraintError(ShipsealError):
    """A write would violate a table's required-field or unique-key constraint."""


class ConflictError(ShipsealError):
    """A concurrent job committed to the same table first. No data from the rejected write is committed."""


class DeliveryError(ShipsealError):
    """Some bundles received no receipt. Receipts for the successful deliveries have been stored."""
