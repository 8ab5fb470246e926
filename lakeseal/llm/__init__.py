"""Preparation of text corpora for training language models.

Each operator reads the columns listed in its docstring, such as ``doc_id`` (an integer) and
``text``. Any other column is ignored or passed through, regardless of its name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
