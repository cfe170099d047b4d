"""Scalar column expressions: text normalisation, match patterns, safe casts and times."""
from .text import normalize_text, scoring_text, search_text, title_preview
from .values import safe_double, safe_long, simple_return

__all__ = [
    "normalize_text",
    "safe_double",
    "safe_long",
    "scoring_text",
    "search_text",
    "simple_return",
    "title_preview",
]
