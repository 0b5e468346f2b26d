"""Text corpus preparation for language-model training: filter, deduplicate, mix, pack and store.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, null or duplicate ``doc_id`` values are passed through,
texts are never truncated, extra columns are ignored regardless of name, and empty input produces
empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need only the third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
