"""Operators that prepare a text corpus for training a language model.

Every operator takes a DataFrame and returns it with additional columns. Unused columns are passed
through regardless of their names, except that a result column replaces an input column of the same name.
:mod:`forecourt.llm.queries` applies the operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
