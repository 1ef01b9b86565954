"""Storage layer: scratch space, day-partitioned datasets and recoverable table transactions."""
