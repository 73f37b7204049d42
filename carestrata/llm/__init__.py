"""Operators that turn a raw corpus into training data for language models.

=================== ====================================================================================
``licenses``        detects license notices using the Dice coefficient of word bigrams
``language``        identifies languages by the nearest TF-IDF centroid
``near_duplicates`` clusters near-duplicates using banded SetSketch registers
``vector_search``   finds exact top-k neighbors using columnar branch and bound
``quality``         scores texts with a factorization machine
``chat``            renders conversations and validates round-trip parsing
``warc``            archives pages; ``capture_index`` indexes them for lookup
``packing``         concatenates token IDs and splits them into sequences
``lm_scoring``      scores texts with a causal self-attention model
``decontamination`` detects edited copies of benchmark items using CGK embeddings
``sentence_pieces`` encodes text using a priority queue of scored symbol pairs, and decodes it
``merkle``          computes a Merkle root over all rows and verifies them using hash midstates
``spelling``        groups words at edit distance 1 using chunks and n-grams
=================== ====================================================================================

``jobs`` applies each operator to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors. For this to work, executor-side
# code must not depend on any other part of the library except ``lake.files``, which is also pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
