"""Validation of the settings passed to entry points."""

from collections.abc import Iterable, Mapping


class MissingSettingsError(ValueError):
    """Raised when one or more required settings are missing or empty."""

    def __init__(self, names: Iterable[str]):
        self.names = tuple(names)
        super().__init__("missing settings: " + ", ".join(self.names))


def require_settings(settings: Mapping[str, object]) -> None:
    """Raise a single `MissingSettingsError` listing any settings that are None or empty."""
    missing = [name for name, value in settings.items() if value is None or value == ""]
    if missing:
        raise MissingSettingsError(missing)
