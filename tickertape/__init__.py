"""tickertape: Spark jobs relating financial news to later stock returns.

Subpackages: `sources` (tables, feeds, price frames, the ticker dictionary,
append-only storage), `functions` (column expressions), `operators`
(DataFrame-to-DataFrame steps), `streaming` (restartable file-stream ingest)
and `plans` (runnable jobs over a folder of tables, and the refresh).
"""
