"""Text normalisation."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase


def ascii_lower(column: str) -> str:
    """Lowercase ASCII letters only; `lower` would also convert characters such as the Kelvin sign."""
    return f"translate({column}, '{ascii_uppercase}', '{ascii_lowercase}')"
