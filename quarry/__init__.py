"""quarry: table, stream and model jobs written as Spark DataFrame plans.

Every job takes DataFrames (or paths) and returns a DataFrame; column names and
hyperparameters are arguments whose defaults follow the jobs documented in the
README.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions (pandas UDFs, per-partition functions) to
# Python workers by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["session", "tables"]
