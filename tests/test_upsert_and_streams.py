"""Late-delivery upserts and streams: idempotent, restartable, split-independent."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from compare import compare_rows
from gridcube.plans import jobs
from gridcube.plans.reference_sql import INGEST_CELLS_SQL
from gridcube.sources.tables import Archive


def test_upsert_late_cells_is_idempotent(spark, small, scratch):
    raw = Archive(spark, small)
    table, first = jobs.upsert_late_cells(raw, scratch)
    assert compare_rows(table, small, INGEST_CELLS_SQL) == []
    again, second = jobs.upsert_late_cells(raw, scratch)
    assert compare_rows(again, small, INGEST_CELLS_SQL) == []
    assert (first.inserted, first.replaced) == (second.inserted, second.replaced)


def split_source(folder: str, name: str, target: str, parts: int, reverse: bool = False) -> list[str]:
    """Write a raw table as several Parquet files, latest deliveries first when ``reverse``."""
    t = pq.read_table(f"{folder}/{name}.parquet")
    order = "descending" if reverse else "ascending"
    t = t.sort_by([("loaded_at", order)])
    n = t.num_rows
    files = []
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        f = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(piece, f)
        files.append(f)
    return files


def test_curated_write_rerun_leaves_same_table(spark, small, scratch):
    raw = Archive(spark, small)
    first = jobs.write_curated_cells(raw, scratch).table
    n_first = first.count()
    again = jobs.write_curated_cells(raw, scratch)
    assert again.table.count() == n_first
    assert compare_rows(again.table, small, INGEST_CELLS_SQL) == []
    reasons = {r["reason"] for r in again.quarantine.select("reason").distinct().collect()}
    assert reasons <= {"no_header", "outside_shape"}
