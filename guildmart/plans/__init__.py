"""Multi-stage orchestration: the end-to-end integration pipeline and crash recovery drills."""
