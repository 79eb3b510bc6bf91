"""Text corpus preprocessing for language model training.

All operators take a DataFrame with `doc_id` and `text` columns and follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are never truncated.
- Other columns are never read, so their names cannot collide with output columns.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles ties, duplicate rows and null ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
