"""Column-level expressions and UDFs.

Functions annotated ``-> str`` take and return Spark SQL expressions for ``selectExpr`` and
``where``, which run inside the JVM. Those annotated ``-> Column`` wrap a vectorised Arrow UDF for
computations that SQL cannot express.
"""

import sys

from pyspark import cloudpickle

# Pickle the Arrow UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
