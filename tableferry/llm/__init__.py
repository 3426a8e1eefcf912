"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with a bigint ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

* null text is treated as an empty string, and text is never truncated;
* every row is a document, even if its ``doc_id`` is null or duplicated;
* other columns are passed through, but are overwritten by output columns of the same name;
* empty input produces an empty result with the same output schema;
* positions are zero-based code point offsets, and span ends are exclusive.
"""

import sys

from pyspark import cloudpickle

from tableferry import errors

# Pickle this package by value so its code ships with each task and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
