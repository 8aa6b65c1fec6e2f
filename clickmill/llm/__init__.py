"""Operators for preparing LLM training data: filtering, deduplication, search, mixing and tokenization.

The rest of the library doesn't depend on this subpackage. See README.md in this directory for details.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
