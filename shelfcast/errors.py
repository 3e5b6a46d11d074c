"""Exceptions that callers can handle."""


class DataValidationError(ValueError):
    """The input violates a validation rule that the job cannot, or is configured not to, recover from."""

    def __init__(self, rule: str, detail: str):
        super().__init__(f"{rule}: {detail}")
        self.rule = rule


class SavedRunError(ValueError):
    """A published run is missing, outdated or corrupt."""
