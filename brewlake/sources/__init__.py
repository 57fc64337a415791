"""Sources and sinks: stored tables, feed pages, snapshots and raw-table loads."""
