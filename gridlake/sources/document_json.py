"""Checking one re-sent order document: pure Python, standard library only.

This module is shipped to executors by value with the job (it imports
nothing from this package), so workers need no installed copy of it.
"""

from __future__ import annotations

import json

# Why a document cannot be used; the first that applies is reported.
NOT_JSON = "not_json"
NO_ENVELOPE = "no_envelope"
NO_RECORDS = "no_records"


def as_text(value):
    """A parsed JSON scalar as text; numbers arrive here as their source text."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"))


def check(body):
    """(reason, records) for one body: reason is None for a usable document,
    and records is then the list as JSON text with every scalar a string."""
    if body is None:
        return NOT_JSON, None
    try:
        doc = json.loads(body, parse_float=str, parse_int=str, parse_constant=str)
    except ValueError:
        return NOT_JSON, None
    result = doc.get("result") if isinstance(doc, dict) else None
    if not isinstance(result, dict):
        return NO_ENVELOPE, None
    records = result.get("records")
    if not isinstance(records, list):
        return NO_RECORDS, None
    rows = [{k: as_text(v) for k, v in r.items()} if isinstance(r, dict) else {} for r in records]
    return None, json.dumps(rows, separators=(",", ":"))
