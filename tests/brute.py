"""A slow, obviously-correct pure-Python model of the review job, for tests.

It follows the written rules one row at a time with the standard library, so
Spark's results can be compared with an independent implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from functools import cache, lru_cache

FIELDS = ["restaurantId", "reviewId", "text", "rating", "publishedAt"]
SHAPE = re.compile(r"\d{4}-\d{1,2}-\d{1,2}[Tt]\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}[Zz]", re.ASCII)
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _no_constants(name):
    raise ValueError(name)


def parse_object(value: str):
    if value.startswith("﻿"):
        value = value[1:]
    try:
        obj = json.loads(value, parse_constant=_no_constants)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def is_long(v) -> bool:
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return LONG_MIN <= v <= LONG_MAX
    if isinstance(v, float):
        return math.isfinite(v) and v.is_integer() and LONG_MIN <= v < 2**63
    return False


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse_ts(s: str):
    if not isinstance(s, str) or not SHAPE.fullmatch(s):
        return None
    y, mo, d, h, mi, sec, frac = (int(x) for x in re.findall(r"\d+", s))
    digits = re.findall(r"\d+", s)[6]
    try:
        base = dt.datetime(y, mo, d, h, mi, sec, tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return base + dt.timedelta(microseconds=int(digits.ljust(6, "0")))


def check(value: str) -> dict:
    obj = parse_object(value)
    if obj is None:
        return {"json_ok": False}
    out = {"json_ok": True}
    out["required"] = all(f in obj for f in FIELDS)
    out["no_extra_keys"] = all(k in FIELDS for k in obj)
    types = True
    ranges = True
    for k in ("restaurantId", "reviewId"):
        if k in obj:
            ok = is_long(obj[k])
            types &= ok
            if ok:
                ranges &= obj[k] > 0
    if "text" in obj:
        types &= isinstance(obj["text"], str)
    if "rating" in obj:
        ok = is_number(obj["rating"])
        types &= ok
        if ok:
            ranges &= 1 <= obj["rating"] <= 10
    if "publishedAt" in obj:
        types &= isinstance(obj["publishedAt"], str)
    out["types"] = types
    out["ranges"] = ranges
    out["min_length"] = not (isinstance(obj.get("text"), str) and len(obj["text"]) == 0)
    out["timestamp"] = parse_ts(obj.get("publishedAt")) is not None
    out["valid"] = all(out[k] for k in ("required", "no_extra_keys", "types", "ranges", "min_length", "timestamp"))
    if out["valid"]:
        out["row"] = (
            int(obj["restaurantId"]), int(obj["reviewId"]), obj["text"], float(obj["rating"]),
            obj["publishedAt"], parse_ts(obj["publishedAt"]),
        )
    return out


def trim_entry(line: str) -> str:
    return line.strip()


@cache
def _fold_char(char: str) -> str:
    return next((form for form in (char.casefold(), char.lower()) if len(form) == 1), char)


@lru_cache(maxsize=64)
def fold(text: str) -> str:
    """Simple case folding: never more than one character for one."""
    return "".join(map(_fold_char, text))


def mask_fold(text: str) -> str:
    """Masking also takes dotted capital and dotless small i for an i."""
    return fold(text).replace("\u0130", "i").replace("\u0131", "i")


def mask_entry(text: str, entry: str) -> tuple[str, int]:
    """The text with the words that begin with ``entry`` masked, and how many."""
    word = lambda c: c.isalnum() or c == "_"
    plain, wanted = mask_fold(text), mask_fold(entry)
    out, done, at, count = [], 0, plain.find(wanted), 0
    while at >= 0:
        end = at + len(entry)
        if at and word(text[at - 1]):
            end = at + 1
        else:
            while end < len(text) and word(text[end]):
                end += 1
            out += [text[done:at], "*****"]
            done, count = end, count + 1
        at = plain.find(wanted, end)
    return "".join(out) + text[done:], count


def mask(text: str, entries) -> str:
    for entry in entries:
        text, _ = mask_entry(text, entry)
    return text


def ratio(masked: str) -> float:
    k = masked.count("*****")
    n = masked.count(" ") + 1
    if k == 0:
        return 0.0
    return ((200 * k + n) // (2 * n)) / 100


def cutoff(as_of: dt.datetime) -> dt.datetime:
    a = as_of.replace(microsecond=0)
    try:
        return a.replace(year=a.year - 1)
    except ValueError:
        return a.replace(year=a.year - 1, month=3, day=1)


def age(ts: dt.datetime, as_of: dt.datetime) -> int:
    micros = (as_of - ts) // dt.timedelta(microseconds=1)
    days = abs(micros) // 86_400_000_000
    return days if micros >= 0 else -days


def latest(rows):
    """rows: dicts with line_id, restaurant_id, review_id, published_ts."""
    best = {}
    for r in rows:
        k = (r["restaurant_id"], r["review_id"])
        b = best.get(k)
        if b is None or (r["published_ts"], -r["line_id"]) > (b["published_ts"], -b["line_id"]):
            best[k] = r
    return best


def summary(current, as_of):
    groups = defaultdict(list)
    for r in current:
        groups[r["restaurant_id"]].append(r)
    out = {}
    for rid, rs in groups.items():
        ratings = [r["rating"] for r in rs if r["rating"] is not None]
        ages = [age(r["published_ts"], as_of) for r in rs]
        lengths = [len(r["masked"]) for r in rs]
        age_sum = sum(ages)
        mean_age = abs(age_sum) // len(ages) * (1 if age_sum >= 0 else -1)
        out[rid] = {
            "review_count": len(rs),
            "average_rating": None if not ratings else sum(ratings) / len(ratings),
            "average_review_length": sum(lengths) // len(lengths),
            "age_oldest": max(ages),
            "age_newest": min(ages),
            "age_average": mean_age,
        }
    return out
