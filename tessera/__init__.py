"""tessera: Spark jobs for web logs, order and device topics, call records, a versioned
cell store, member documents, mobile app usage, word counts and a wine-quality regression.

Every job is a function from DataFrames (or table paths) to a DataFrame, built with the
DataFrame API so that Catalyst plans it and Tungsten runs it. Sub-packages:

- ``sources``: reading the input tables, topic records and text/key-value/JDBC files.
- ``functions``: Column expressions (tokenizing, IP numbers, Java string hash, parsers).
- ``operators``: reusable relational building blocks (range join, salted count, top-n,
  versioned cells, total-order sort, retry with dead letters).
- ``plans``: the jobs themselves, one module per domain.
- ``streaming``: stream sources over tables and replay-safe sinks.
"""

from tessera.session import build_session, run_dir, shared_dir

__all__ = ["build_session", "run_dir", "shared_dir"]
