"""A plain-Python reading of landing files, written from the dataset's rules, to check the Spark jobs."""

from __future__ import annotations

import csv
import io
import os

import duckdb

from lakestage.layout import KNOWN_COLUMNS, MISSING_TOKENS


def load_rows(tables_dir: str):
    con = duckdb.connect()
    return con.execute(
        f"SELECT path, load_id, modified_at, content FROM read_parquet('{tables_dir}/landing_files.parquet')"
    ).fetchall()


def write_files(rows, root: str) -> None:
    for path, _, modified, content in rows:
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write((content or "").encode("utf-8"))
        t = modified.timestamp()
        os.utime(target, (t, t))


def is_data(path: str, content: str) -> bool:
    return bool(content) and not path.rsplit("/", 1)[-1].startswith(("_", "."))


def parse(content: str):
    """Header names (lower case, BOM removed) and records (lists of fields, blank lines skipped)."""
    text = content.removeprefix("﻿")
    rows = [r for r in csv.reader(io.StringIO(text, newline=""))]
    header = [h.lower() for h in rows[0]]
    return header, [r for r in rows[1:] if r]


def merged(rows):
    """Per data file in path order: (path, header, records as dicts with empty fields as None)."""
    out = []
    for path, load_id, _, content in sorted(rows, key=lambda r: r[0].encode()):
        if not is_data(path, content):
            continue
        header, records = parse(content)
        recs = []
        for r in records:
            r = (r + [None] * len(header))[: len(header)]
            recs.append({h: (v if v != "" else None) for h, v in zip(header, r)})
        out.append((path, load_id, header, records, recs))
    return out


def infer(values):
    vals = [v for v in values if v is not None and v not in MISSING_TOKENS]
    if not vals:
        return "string"
    import re

    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vals):
        return "double"
    return "string"


KNOWN = KNOWN_COLUMNS
