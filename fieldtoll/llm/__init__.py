"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. Unless documented otherwise:

- Operators return one row per input row, so empty input produces empty output.
- Added columns overwrite input columns with the same name. Other columns pass through unchanged.
- Documents are keyed by ID and text. Duplicate rows count as one document and get the same result.
  Rows with the same ID, or with no ID, are distinguished by their text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
