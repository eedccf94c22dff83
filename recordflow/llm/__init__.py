"""Preparing text corpora for language-model training: filters, deduplication, scoring and mixing.

Functions that run inside Spark tasks travel to the executors with their code, so this
package need not be installed there; numpy, pyarrow and pyahocorasick must be.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
