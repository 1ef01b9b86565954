"""Every analysis and job with its default settings, as a function of `(spark, data_dir)`.

`data_dir` must follow the layout described in `flagfall.queries.folder`. Jobs that write output
use a new scratch directory on each call; use `flagfall.plans` or `flagfall.streaming` to set
the output path yourself.

The `*_SQL` constant next to a query is its reference implementation in plain DuckDB SQL, over
views named after the tables. The tests check that both return the same result.
"""
