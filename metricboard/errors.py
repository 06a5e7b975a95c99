"""Exceptions for configuration, schema, data quality and sync failures."""


class SettingError(ValueError):
    """Raised when a job setting is missing, unknown or malformed."""


class SchemaError(ValueError):
    """Raised when a table or result does not have the columns a job requires."""


class DataError(ValueError):
    """Raised when source data violates a constraint the calculations depend on, such as unique ids."""


class SyncError(RuntimeError):
    """Raised when some metrics fail during a sync. The remaining metrics were completed and recorded."""
