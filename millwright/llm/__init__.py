"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions; their docstrings describe any operator-specific behavior:

- Every input row is a document, including duplicates. Null text is treated as empty, and invalid UTF-8 bytes are
  replaced with U+FFFD. Texts are always read in full, so a task's memory usage scales with its longest text.
- An empty input produces an empty result with the normal output schema.
- Other input columns may have any name, but are overwritten if the name collides with an output column.
- Unless stated otherwise, a word is a run of characters other than the space and U+0009 to U+000D.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
