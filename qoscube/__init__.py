"""qoscube: service-quality analytics for set-top-box fleets on Apache Spark.

The package turns raw device log messages into windowed KPI cubes (guide
response time, poster load timeliness, first-frame latency, play and user
counts, stall and success rates), and offers the surrounding data work as
plain ``DataFrame -> DataFrame`` functions: relational reports, file and
database I/O, graph algorithms on the programme-guide link graph, streaming
jobs and machine-learning pipelines.

Sub-packages:

* ``sources``   -- reading tables and log layouts, file / JDBC / custom sources
* ``functions`` -- column helpers (exact rounding, integer parsing, log times, text)
* ``operators`` -- reusable relational operators (KPI cube, look-back join,
  set difference, graph algorithms, sized broadcast)
* ``plans``     -- the jobs themselves, one function per job taking
  ``(spark, base_dir)`` and returning a DataFrame
* ``streaming`` -- Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
