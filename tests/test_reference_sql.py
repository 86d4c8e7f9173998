"""The feed quality reports equal their reference SQL run by DuckDB."""

import os

import duckdb
import pytest

from reviewsift import jobs
from reviewsift.operators import quality


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for name in ("feed_lines", "review_history"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_feed_duplicate_lines_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = sorted(tuple(r) for r in jobs.feed_duplicate_lines(spark, tables_dir).collect())
    assert got == sorted(_duck(tables_dir, quality.FEED_DUPLICATE_LINES_SQL))


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_replayed_lines_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = sorted((r.file_name, r.line_no, r.copies, list(r.run_ids), r.first_line_id) for r in jobs.replayed_lines(spark, tables_dir).collect())
    want = sorted((a, b, c, list(d), e) for a, b, c, d, e in _duck(tables_dir, quality.REPLAYED_LINES_SQL))
    assert got == want


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_lexicon_sql(spark, request, folder):
    from reviewsift.operators import lexicon_tools
    from reviewsift.sources import lexicon

    tables_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW lexicon_lines AS SELECT * FROM read_parquet('{os.path.join(tables_dir, 'lexicon_lines.parquet')}')")
    loaded = sorted(tuple(r) for r in jobs.load_lexicon(spark, tables_dir).collect())
    assert loaded == sorted(con.execute(lexicon.LOAD_LEXICON_SQL).fetchall())
    con.execute(f"CREATE VIEW lexicon AS {lexicon.LOAD_LEXICON_SQL}")
    dead = sorted(tuple(r) for r in jobs.lexicon_dead_entries(spark, tables_dir).collect())
    assert dead == sorted(con.execute(lexicon_tools.LEXICON_DEAD_ENTRIES_SQL).fetchall())
