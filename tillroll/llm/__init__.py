"""Operators that prepare documents for training language models.

Every module holds one operator with a general interface and, at its end, a
ready-to-run function of ``(spark, folder)`` over the tables in ``folder``.

The functions that run inside Spark's Python workers travel with the job by
value, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
