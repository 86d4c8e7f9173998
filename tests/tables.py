"""Reading the stored tables with pyarrow for the brute-force model."""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow.parquet as pq

from tests import brute


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


@lru_cache(maxsize=8)
def _stored_rows(tables_dir: str) -> list[dict]:
    """History rows plus valid feed lines, typed, as the model sees them."""
    out = []
    for r in rows(tables_dir, "review_history"):
        out.append({**r, "published_ts": brute.parse_ts(r["published_at"])})
    for r in rows(tables_dir, "feed_lines"):
        c = brute.check(r["value"])
        if c.get("valid"):
            rid, rev, text, rating, pub, ts = c["row"]
            out.append({
                "line_id": r["line_id"], "run_id": r["run_id"], "restaurant_id": rid, "review_id": rev,
                "text": text, "rating": rating, "published_at": pub, "published_ts": ts,
            })
    return tuple(out)


def stored_rows(tables_dir: str) -> list[dict]:
    return list(_stored_rows(tables_dir))


@lru_cache(maxsize=32)
def entries(tables_dir: str, up_to_run: int | None = None) -> list[str]:
    lex = sorted(rows(tables_dir, "lexicon_lines"), key=lambda r: r["entry_id"])
    out = []
    for r in lex:
        if up_to_run is not None and r["run_id"] > up_to_run:
            continue
        w = brute.trim_entry(r["line"])
        if w:
            out.append(w)
    return tuple(out)
