"""Exceptions that callers are expected to handle separately."""


class TableNotReady(RuntimeError):
    """The table has not been loaded yet, or a rewrite is incomplete."""


class StatementFailed(RuntimeError):
    """A caller's SQL statement could not be parsed or resolved."""


class TripNotFound(LookupError):
    """No trip in Silver exactly matches the given id."""
