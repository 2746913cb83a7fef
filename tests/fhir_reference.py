"""Brute-force, single-process readings of export files, used as test oracles."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq


def _reject(name):
    raise ValueError(name)


def strict(text):
    try:
        return True, json.loads(text, parse_constant=_reject)
    except (ValueError, RecursionError):
        return False, None


def compact(obj) -> str:
    return json.dumps(obj, separators=(",", ":"), ensure_ascii=False)


def raw_files(folder: str):
    return pq.read_table(f"{folder}/raw_files.parquet").to_pylist()


def ndjson_lines(folder: str, include_wrapped=True):
    for f in raw_files(folder):
        name = f["file_name"]
        if not name.endswith(".ndjson"):
            continue
        if not include_wrapped and name.endswith("-wrapped.ndjson"):
            continue
        for no, raw in enumerate(f["content"].split(b"\n"), start=1):
            if raw.endswith(b"\r"):
                raw = raw[:-1]
            text = raw.decode("utf-8", errors="replace")
            if not text.strip():
                continue
            try:
                raw.decode("utf-8")
                utf8 = True
            except UnicodeDecodeError:
                utf8 = False
            yield f["path"], no, raw, text, utf8


def explode(folder: str):
    out = []
    for path, no, raw, text, utf8 in ndjson_lines(folder):
        if not utf8:
            continue
        ok, obj = strict(text)
        if not ok or not isinstance(obj, dict):
            continue
        if isinstance(obj.get("raw"), dict):
            obj = obj["raw"]
        if obj.get("resourceType") == "Bundle" and isinstance(obj.get("entry"), list):
            for i, e in enumerate(obj["entry"]):
                if isinstance(e, dict) and isinstance(e.get("resource"), dict):
                    r = e["resource"]
                    out.append((path, no, i, _s(r.get("resourceType")), _s(r.get("id")), r))
        elif "resourceType" in obj or "id" in obj:
            out.append((path, no, None, _s(obj.get("resourceType")), _s(obj.get("id")), obj))
    return out


def _s(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def utc(text):
    if not isinstance(text, str):
        return None
    try:
        t = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def one_decimal(v) -> str:
    return str(Decimal(repr(v)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
