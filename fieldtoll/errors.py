"""Exceptions that fail a job. Bad rows and bad files are reported instead of raising."""


class MissingInputError(FileNotFoundError):
    """A required table, file or directory does not exist."""


class LayoutError(ValueError):
    """An input is missing required columns or properties."""


class ReconciliationError(RuntimeError):
    """A job's output rows do not reconcile with its input rows."""


class RewrittenSourceError(RuntimeError):
    """Source rows were rewritten after a running stream had already processed them."""
