"""Turn a table into a feed: a folder of Parquet files that arrive one after another."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq


def stage_feed(table_file: str, feed_dir: str, parts: int, order_by: str | None = None,
               first: int = 0, last: int | None = None) -> None:
    """Write the table's rows as ``parts`` files (in ``order_by`` order when given) and
    copy files ``first`` to ``last - 1`` of them into ``feed_dir``, oldest first."""
    table = pq.read_table(table_file)
    if order_by:
        table = table.take(pc.sort_indices(table, sort_keys=[(order_by, "ascending")]))
    os.makedirs(feed_dir, exist_ok=True)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(first, parts if last is None else last):
        path = os.path.join(feed_dir, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
