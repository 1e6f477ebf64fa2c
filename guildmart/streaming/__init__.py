"""Structured Streaming consumers of the change feeds.

None of them sets a watermark: a change is applied however late it arrives, so results are updated in
stored tables and never finalized.
"""
