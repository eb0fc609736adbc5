"""Many range files are put in place without asking for the file system each time."""

from feedrows import block, make_feed

from utxolake.plans import backfill, lake_export
from utxolake.sources.lake import list_range_files, table_folder


def test_lookups_do_not_grow_with_files(spark, scratch, monkeypatch):
    calls, find = [], lake_export._fs
    monkeypatch.setattr(lake_export, "_fs", lambda spark, path: calls.append(path) or find(spark, path))
    feed = make_feed(spark, [block(h) for h in range(16)])
    for _ in range(2):  # the second time over the files of the first
        backfill.write_range_files(feed, scratch, 1)
        for table in lake_export.TABLE_ORDER:
            assert sorted(f[:2] for f in list_range_files(spark, table_folder(scratch, table))) == [(h, h) for h in range(16)]
    assert len(calls) < 2 * 16
