"""Validation for arguments that Spark would accept but that silently produce wrong results."""


def require_positive(**values: float) -> None:
    """Raise `ValueError` unless every keyword argument is positive."""
    for name, value in values.items():
        if value <= 0:
            raise ValueError(f"{name} must be positive, not {value}")


def require_fraction(**values: float) -> None:
    """Raise `ValueError` unless every keyword argument is in [0, 1] (not a percentage)."""
    for name, value in values.items():
        if not 0 <= value <= 1:
            raise ValueError(f"{name} must be between 0 and 1, not {value}")
