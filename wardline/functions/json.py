"""Strict JSON checks and NDJSON line splitting.

Spark's JSON readers are lenient: they accept trailing garbage after a value
and non-numeric numbers. Validation and the "is this line a JSON object"
decision use Python's parser in Arrow batches instead; all field extraction
afterwards stays in Spark's JSON functions.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reject_constant(name: str):
    raise ValueError(f"non-numeric number {name}")


def strict_kind(text: str | None) -> str | None:
    """Kind of the single JSON value in ``text`` or None if it is not strict JSON."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


@F.arrow_udf(T.StringType())
def json_kind(texts: pa.Array) -> pa.Array:
    """Arrow-batched :func:`strict_kind`, holding one text at a time."""
    return pa.array((strict_kind(text.as_py()) for text in texts), pa.string())


def _number(text: str) -> int | float:
    value = float(text)
    return int(value) if value.is_integer() else value


def _digest(text: str) -> str | None:
    try:
        value = json.loads(text, parse_float=_number)
    except (ValueError, RecursionError):
        return None
    return hashlib.sha256(json.dumps(value, sort_keys=True, separators=(",", ":")).encode()).hexdigest()


@F.pandas_udf(T.StringType())
def json_digest(texts: pd.Series) -> pd.Series:
    """A digest that equal JSON values share, whatever their white space and order
    of keys; null for other texts."""
    return texts.map(_digest, na_action="ignore")


def is_json_object(text: str | Column) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(json_kind(c) == F.lit("object"), F.lit(False))


LINE_SCHEMA = ("path string, line_no bigint, text string, utf8_ok boolean, "
               "kind string, head string")


def _split_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        paths, numbers, texts, valid, kinds, heads = [], [], [], [], [], []
        for path, content in zip(pdf["path"], pdf["content"]):
            if content is None:
                continue
            for no, raw in enumerate(bytes(content).split(b"\n"), start=1):
                if raw.endswith(b"\r"):
                    raw = raw[:-1]
                text = raw.decode("utf-8", errors="replace")
                if not text.strip():
                    continue
                try:
                    raw.decode("utf-8")
                    ok = True
                except UnicodeDecodeError:
                    ok = False
                paths.append(path)
                numbers.append(no)
                texts.append(text)
                valid.append(ok)
                kinds.append(strict_kind(text) if ok else None)
                heads.append(raw[:200].decode("utf-8", errors="replace"))
        if paths:
            yield pd.DataFrame({"path": paths, "line_no": numbers, "text": texts,
                                "utf8_ok": valid, "kind": kinds, "head": heads},
                               columns=["path", "line_no", "text", "utf8_ok", "kind", "head"])


def file_lines(files: DataFrame) -> DataFrame:
    """Non-blank lines of each file in ``files`` (``path``, ``content``).

    Lines are split on ``\\n`` with a trailing ``\\r`` removed; blank lines
    are skipped but still counted by ``line_no`` (1-based). ``text`` is the
    line decoded as UTF-8 with invalid bytes replaced, ``utf8_ok`` says whether
    the bytes were valid, ``kind`` is the strict JSON kind of the line (null
    when it is not exactly one JSON value) and ``head`` the first 200 bytes.
    Files are split where they are, in the tasks that hold them.
    """
    return files.select("path", "content").mapInPandas(_split_files, LINE_SCHEMA)


def string_at(text: str, path: str) -> Column:
    """The JSON string at ``path`` of the JSON column ``text``; null where there
    is none or where another type stands."""
    found = F.try_variant_get(F.try_parse_json(text), path, "variant")
    return F.when(F.coalesce(F.schema_of_variant(found) == "STRING", F.lit(True)), F.get_json_object(text, path))


def _localize(resource: str | None, city: str | None, state: str | None, country: str | None,
              postal_code: str | None, stamp: str | None) -> str | None:
    if resource is None:
        return None
    try:
        obj = json.loads(resource)
    except ValueError:
        return resource
    if not isinstance(obj, dict):
        return resource
    if obj.get("meta") is None:
        obj["meta"] = {}
    meta = obj["meta"]
    if isinstance(meta, dict) and "generated" not in meta and stamp is not None:
        meta["generated"] = stamp
    address = obj.get("address")
    targets = address if isinstance(address, list) else [address] if isinstance(address, dict) else []
    for a in targets:
        if isinstance(a, dict):
            a["city"], a["state"], a["country"], a["postalCode"] = city, state, country, postal_code
    return json.dumps(obj, separators=(",", ":"), ensure_ascii=False)


@F.pandas_udf(T.StringType())
def localize_resource(resource: pd.Series, city: pd.Series, state: pd.Series, country: pd.Series,
                      postal_code: pd.Series, stamp: pd.Series) -> pd.Series:
    """Stamp ``meta.generated`` where absent and overwrite city, state,
    country and postal code of every top-level address (list or object).

    The resource is patched as parsed JSON so unknown fields survive; the
    result is compact JSON with the original key order.
    """
    return pd.Series([_localize(*row) for row in zip(resource, city, state, country, postal_code, stamp)],
                     dtype=object)
