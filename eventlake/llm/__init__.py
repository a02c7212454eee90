"""Operators that turn raw documents and web pages into training data for language models.

Documents have ``doc_id`` and ``text`` columns. Operators that return documents pass all other
columns through, whatever their names; an input column named like an output column is overwritten.
No operator truncates long texts, and empty input always produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
