"""Exceptions for invalid job inputs. Missing inputs raise `FileNotFoundError` instead."""


class InputError(ValueError):
    """A job input is invalid and must be corrected before the job can run."""


class SchemaError(InputError):
    """A required input column is missing or has an incompatible type."""


class InvalidZoneLineError(InputError):
    """A zone lookup line has no valid id or too few fields."""
