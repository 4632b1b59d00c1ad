"""Operators that turn a table of documents into training data for language models.

Each takes DataFrames and returns one. Documents have an integer ``doc_id`` and a ``text``. Unless
documented otherwise, null text is treated as empty, null ids are preserved, duplicate rows produce
duplicate results, other columns are ignored and empty input produces empty output.

Code that runs inside tasks is pickled by value, so executors need the libraries that it imports but
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
