"""Trial runs of restarts, resets, backfills and incremental loads."""
