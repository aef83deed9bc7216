"""matchlake: football feeds and relational reports as Spark DataFrame jobs.

Packages:

- ``sources``: readers for landed feed tables and writers for warehouse tables.
- ``functions``: column expressions (name keys, date parsing, seasons, odds margins).
- ``operators``: DataFrame-in, DataFrame-out transformations.
- ``plans``: jobs that read a folder of tables and run operators end to end.
- ``streaming``: Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
