"""Event-list expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lasttouch.functions.text import strip_ws


def event_codes(event_list: Column | str) -> Column:
    """Distinct non-empty stripped codes of a comma-separated event list; empty for NULL."""
    c = F.col(event_list) if isinstance(event_list, str) else event_list
    codes = F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda x: strip_ws(x))
    return F.array_distinct(F.filter(codes, lambda x: x != ""))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def has_event(event_list: Column | str, code: str) -> Column:
    """True when a stripped piece of the event list equals the code as text; never NULL.
    A single regular expression, so the test stays in generated code."""
    c = F.col(event_list) if isinstance(event_list, str) else event_list
    ws = r"[\s\x{1c}-\x{1f}]*"
    pattern = rf"(?U)(?:^|,){ws}{_regex_literal(code)}{ws}(?:,|$)"
    return F.coalesce(c.rlike(pattern), F.lit(False))
