"""Entity resolution for duplicate customers that exact natural key matching misses."""
