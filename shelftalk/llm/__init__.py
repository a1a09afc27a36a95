"""Operators that turn a raw text corpus into training data for language models.

Each operator is a DataFrame function in its own module, and :mod:`shelftalk.llm.jobs` applies them to a
directory of tables. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
