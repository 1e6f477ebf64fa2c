"""Approximate aggregates from small, mergeable sketches, computed in one scan without shuffling the input rows."""
