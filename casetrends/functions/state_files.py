"""Reading daily state files: CSV text that is accepted or rejected as a whole."""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrends import schemas
from casetrends.functions.messages import type_integer, type_report_date

STATE_FILE = schemas.struct(("reason", schemas.S), ("rows", T.ArrayType(schemas.STATE_HISTORY)))


def read_state_file(content: str | None) -> tuple[str | None, list[dict]]:
    """Reason for rejecting a file (None if it is good) and its distinct state rows.

    Columns are found by header name and others ignored.  Rows without a state are left out, blank
    lines too; an empty number is 0.
    """
    names = schemas.STATE_HISTORY.names
    try:
        lines = [line for line in csv.reader(io.StringIO(content or "", newline=""), strict=True) if line]
    except csv.Error:
        return "unreadable line", []
    header = lines[0] if lines else []
    missing = [n for n in names if n not in header]
    if missing:
        return f"missing column: {missing[0]}", []
    found: dict[tuple, dict] = {}
    if any(len(line) != len(header) for line in lines):
        return "line of another length", []
    for line in lines[1:]:
        row = {n: line[header.index(n)] for n in names}
        if not row["state"]:
            continue
        row["date"], bad = type_report_date(row["date"])
        if bad:
            return "unreadable date", []
        for name in schemas.HISTORY_SUMS:
            row[name], bad = type_integer(row[name]) if row[name] else (0, False)
            if bad:
                return f"unreadable number: {name}", []
        if found.setdefault((row["date"], row["state"]), row) != row:
            return "different rows for one date and state", []
    return None, list(found.values())


@F.pandas_udf(STATE_FILE)
def state_file(content: pd.Series) -> pd.DataFrame:
    """Struct of ``reason`` and ``rows`` per file."""
    files = [read_state_file(c) for c in content]
    return pd.DataFrame({"reason": [r for r, _ in files], "rows": [rows for _, rows in files]})
