"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenisation and archiving.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD;
- texts are never truncated, so memory usage is proportional to the longest one;
- each input row produces one output row, including duplicate rows and null ids, and empty input gives empty output;
- extra columns are passed through, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the code by value with each task, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
