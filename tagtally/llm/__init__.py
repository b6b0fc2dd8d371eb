"""Preparation of text corpora for language-model training.

One module per step: near-duplicate documents and embeddings, repeated
passages, fingerprints, token counts, quality scores, page text, mixing,
packing and sharding. ``queries`` applies each step to a folder of tables.

The functions that run inside tasks travel with the job, so executors need
numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
