"""Operators that clean, measure and deduplicate text for training data.

Nothing outside this package imports it. Each operator takes and returns
DataFrames; each module also has one function of ``(spark, folder)`` that
applies its operator to a whole table of a table folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
