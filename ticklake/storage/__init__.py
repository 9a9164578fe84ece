"""Table storage locations, catalog naming and compaction."""
