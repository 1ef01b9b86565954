"""Structured Streaming jobs over incoming trip files.

Trips arrive days late and some have timestamps that are years off, so no watermark could evict
state without dropping rows. The jobs therefore keep their state in the Parquet tables that they
maintain, where day partitions untouched by a batch add no processing cost.
"""
