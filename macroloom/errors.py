"""Errors raised by the library."""


class MacroloomError(Exception):
    """Base class for all library-specific errors."""


class ConfigurationError(MacroloomError):
    """The Spark session is missing a setting required by a job."""


class UnknownSourceError(MacroloomError):
    """The requested provider is not registered in the warehouse."""


class ConstraintError(MacroloomError):
    """A write was rejected because its rows violate a table constraint."""


class HeaderError(MacroloomError):
    """A CSV header does not match the table schema."""


class ShapefileError(MacroloomError):
    """A boundary layer could not be loaded from its shapefiles."""


class MissingTableError(MacroloomError):
    """A table required by a reader does not exist in the warehouse."""


class BackupError(MacroloomError):
    """A backup is missing or corrupt, or the restore was not confirmed."""


class UnfinishedWriteError(MacroloomError):
    """A table is being replaced, or its replacement was interrupted."""
