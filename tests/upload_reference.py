"""A plain-Python restatement of the upload rules, used as the tests' expectation.

It reads the landing table with pyarrow and parses lines with the standard
``csv`` module, independently of the Spark expressions under test.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq

COLUMNS = {
    "departments": ["iddepartment", "namedepartment"],
    "classes": ["idclass", "nameclass", "iddepartment"],
    "students": ["idstudent", "namestudent", "phonenumber", "address", "idclass"],
    "subjects": ["idsubject", "namesubject", "credit"],
    "grades": ["idstudent", "idsubject", "term", "grade"],
}
KEYS = {"departments": 1, "classes": 1, "students": 1, "subjects": 1, "grades": 2}
INTS = {"term", "credit"}
FLOATS = {"grade"}
INT_RE = re.compile(r"^ *[+-]?[0-9]+ *\Z")
DEC_RE = re.compile(r"^ *[+-]?[0-9]+(\.[0-9]+)? *\Z")


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def to_utc(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def split(line: str) -> list[str]:
    return next(csv.reader([line])) if line != "" else [""]


def f32(x: float) -> float:
    import numpy as np

    return float(np.float32(x))


def typed(col: str, text):
    if text is None:
        return None
    if col in INTS:
        if not INT_RE.match(text):
            return None
        v = int(text.strip())
        return v if -(2**31) <= v < 2**31 else None
    if col in FLOATS:
        return f32(float(text.strip())) if DEC_RE.match(text) else None
    return text


def target(file_name: str):
    prefix = file_name.split("_", 1)[0]
    return prefix if prefix in COLUMNS else None


def distinct_lines(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["file_name"], r["line_no"]), r)
    return list(seen.values())


def data_line(r: dict) -> bool:
    return r["line_no"] != 1 and r["line"].strip(" ") != ""


def parse(r: dict, table: str) -> dict:
    fields = split(r["line"])
    out = {"n_fields": len(fields)}
    for i, col in enumerate(COLUMNS[table]):
        raw = fields[i] if i < len(fields) else None
        raw = None if raw == "" else raw
        out[col] = typed(col, raw)
        out["raw_" + col] = raw
    return out


def valid_lines(uploads: list[dict], table: str) -> list[dict]:
    out = []
    for r in distinct_lines(uploads):
        if not r["file_name"].startswith(table + "_") or not data_line(r):
            continue
        p = parse(r, table)
        if all(p["raw_" + c] is not None for c in COLUMNS[table][: KEYS[table]]):
            p.update(file_name=r["file_name"], line_no=r["line_no"], received_at=to_utc(r["received_at"]))
            out.append(p)
    return out


def order(p: dict):
    return (p["received_at"], p["file_name"], p["line_no"])


def imported(folder: str, table: str) -> list[tuple]:
    cols = COLUMNS[table]
    k = KEYS[table]
    result = {tuple(r[c] for c in cols[:k]): tuple(r[c] for c in cols) for r in read_table(folder, table)}
    best = {}
    for p in valid_lines(read_table(folder, "upload_lines"), table):
        key = tuple(p[c] for c in cols[:k])
        if key not in best or order(p) > order(best[key]):
            best[key] = p
    for key, p in best.items():
        result[key] = tuple(p[c] for c in cols)
    return list(result.values())
