"""riverbed: Spark jobs that turn raw listening, customer and sensor data into analysis-ready tables.

The package is a set of ``DataFrame -> DataFrame`` functions with I/O at the edges:

* ``functions``  -- column expressions (epoch times, surrogate keys, calendar parts, strict casts)
* ``sources``    -- readers for JSON-lines and CSV text, from files or from a table of lines
* ``sinks``      -- file writers and a replace/append table store
* ``operators``  -- relational building blocks (consent filter, semi-joins, last-write-wins upsert,
                    quality checks, graph iterations, sketches)
* ``plans``      -- the jobs a user runs: the star-schema warehouse, the consent-gated lake,
                    the keyed lookup tables and the listening analytics
* ``streaming``  -- incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
