"""Operators for preparing text corpora for language-model training.

Each module holds one operator, its job over a data folder, and what else that
job needs. Functions that run inside Python tasks travel to the executors by
value, so a worker needs only PySpark, numpy and pyarrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
