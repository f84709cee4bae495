"""barlake: a PySpark analytics engine for a daily security-price lake.

The library cleans an exchange's symbol directory, merges staged per-symbol
price history into a bars table, splits equities from exchange-traded funds,
and derives the dashboard's analytics (daily performance, moving averages,
monthly summaries, volume rankings) together with data-quality checks,
ingest monitoring, incremental refreshes and streaming ingest.

Every transformation is a plain ``DataFrame -> DataFrame`` function built
from Spark's own operators, so Catalyst prunes columns, pushes filters into
the Parquet scans and picks join strategies.  Input and output locations are
always arguments.

Layout:

* :mod:`barlake.functions` - column expressions (percent changes, rounding,
  date parsing, symbol recovery, security classification).
* :mod:`barlake.sources` - readers for the lake tables, the pipe-delimited
  directory file, staged bar CSVs and JDBC tables.
* :mod:`barlake.sinks` - CSV, per-symbol CSV, partitioned catalog tables and
  JDBC writers.
* :mod:`barlake.operators` - the transformations themselves.
* :mod:`barlake.plans` - ready-made queries over a lake root and the whole
  jobs (directory extract, download, warehouse load, model build, refresh).
* :mod:`barlake.streaming` - Structured Streaming versions of the ingest,
  fetch-status and monthly-summary jobs.
"""

__version__ = "0.1.0"
