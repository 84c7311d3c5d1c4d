"""A plain-Python reading of landed uploads, used as a brute-force check of the
Spark parsing jobs. It follows the file dialect line by line with the standard
csv module and explicit type rules."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import re

import pyarrow.parquet as pq

COLUMNS = ["sale_id", "customer_id", "product", "category", "quantity", "unit_price",
           "total_amount", "payment_method", "status", "sale_date"]
KINDS = ["int", "int", "str", "str", "int", "dec", "dec", "str", "str", "date"]


def _strip_cr(s: str) -> str:
    return s[:-1] if s.endswith("\r") else s


def _convert(text, kind):
    if text is None:
        return None, True
    if kind == "str":
        return text, True
    if kind == "int":
        if re.fullmatch(r"-?[0-9]+", text):
            v = int(text)
            return v, -(2 ** 63) <= v < 2 ** 63
        return None, False
    if kind == "dec":
        if re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
            return decimal.Decimal(text).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP), True
        return None, False
    if kind == "date":
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            try:
                return dt.date.fromisoformat(text), True
            except ValueError:
                return None, False
        return None, False
    raise ValueError(kind)


def parse_line(line: str):
    """(values, malformed) of one data line without its trailing CR."""
    fields = next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True, strict=False))
    # An unquoted empty field and a quoted empty field both mean NULL here.
    fields = [f if f != "" else None for f in fields]
    if len(fields) != len(COLUMNS):
        return [None] * len(COLUMNS), True
    out, ok = [], True
    for f, k in zip(fields, KINDS):
        v, good = _convert(f, k)
        out.append(v)
        ok = ok and good
    if not ok:
        return [None] * len(COLUMNS), True
    return out, False


def load(folder: str):
    return pq.read_table(f"{folder}/sale_files.parquet").to_pylist()


def uploads(rows):
    by = {}
    for r in rows:
        by.setdefault((r["file_name"], r["arrived_at"]), []).append(r)
    return by


def header_ok(lines) -> bool:
    first = [r for r in lines if r["line_no"] == 1]
    return bool(first) and _strip_cr(first[0]["line"]).lower() == ",".join(COLUMNS)


def parsed_rows(rows):
    out = []
    for (name, at), lines in uploads(rows).items():
        if not header_ok(lines):
            continue
        for r in lines:
            if r["line_no"] <= 1 or _strip_cr(r["line"]) == "":
                continue
            values, bad = parse_line(_strip_cr(r["line"]))
            out.append((name, at, r["line_no"], *values, bad))
    return out
