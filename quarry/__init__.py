"""quarry: table cleaning, reporting and extraction jobs written for Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``), the
report and cleaning jobs composed from them (``plans``) and their
incremental, file-triggered forms (``streaming``).
"""

import sys

from pyspark import cloudpickle

# Some operators run Python inside tasks (page parsing, per-partition
# numbering, the link fold).  Serialising the package's functions by value
# ships that code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
