"""Structured Streaming jobs that incrementally update warehouse tables.

Rows may arrive weeks late or be redelivered at any time, so no job uses a watermark: results never
depend on arrival order, batch boundaries or restarts. State is stored on disk, in RocksDB or in
warehouse tables.
"""
