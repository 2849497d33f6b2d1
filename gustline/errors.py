"""Exceptions for errors the user can fix, as opposed to Spark or storage failures."""


class UsageError(ValueError):
    """A job cannot run with the arguments it was given."""


class RuleError(UsageError):
    """The quality rules cannot be applied: none are defined, or a predicate is invalid."""


class MissingTableError(UsageError, LookupError):
    """A job reads a table that no upstream job has written."""


def require_text(**arguments: object) -> None:
    """Raise :class:`UsageError` naming each argument that is missing or blank."""
    blank_names = [
        name for name, value in arguments.items() if not str(value or "").strip()
    ]
    if blank_names:
        raise UsageError(f"Must not be blank: {', '.join(blank_names)}")
