"""Row-by-row reference implementations of the queries in pure Python.

Each public function in `audits`, `network` and `reports` takes `SnapshotTables` and produces the
expected rows for the query of the same name.
"""
