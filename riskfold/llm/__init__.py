"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames plus the job that applies it to a table:
``archives`` (WARC files), ``line_dedup``, ``main_text`` (HTML), ``quotations`` (chat threads),
``quality`` (line frequency rules), ``near_duplicates``, ``packing`` (length buckets),
``token_index`` (wavelet matrix files), ``byte_pairs`` (byte-level BPE) and ``fingerprints``.

Functions that run inside tasks travel with the job, so executors need only the third-party
libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
