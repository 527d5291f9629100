"""Custom exceptions raised by the library."""


class SettingsError(ValueError):
    """A setting is missing or invalid. Raised before the job does any work."""


class SchemaError(ValueError):
    """A table is missing a column declared in its schema."""


class SnapshotChangedError(RuntimeError):
    """The database changed during extraction, so the extracted tables may be inconsistent."""
