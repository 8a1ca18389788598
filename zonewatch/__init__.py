"""zonewatch: zone analytics and service observability on Spark DataFrames.

The package answers rectangular-zone questions over building points (counts,
areas, densities, density comparisons and confidence histograms), answers
request tables in bulk with result reuse and retry routing, turns metric event
logs and streams into sliding-window metrics, and reports backlog, recovery,
freshness and run-to-run comparisons.

Layout:

* ``sources``   -- table readers, stream readers and file sinks.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame -> DataFrame transformations (the batch logic).
* ``streaming`` -- Structured Streaming jobs built on the same operators.
* ``plans``     -- runnable jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
