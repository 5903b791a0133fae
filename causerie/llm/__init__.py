"""Operators that turn raw text, vectors and chats into language-model training data.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with its own
parameters, and the ``run_*(spark, data_dir)`` job that applies it to a whole table:

* ``exact_dedup``     -- copies found by counting quotient filters, verified byte by byte
* ``passage_dedup``   -- sentences and lines that repeat anywhere in the corpus
* ``toxicity``        -- severity grades by ordinal regression
* ``quality``         -- quality scores by an additive model with pairwise interactions
* ``mixing``          -- sources mixed to target weights along a training schedule
* ``vector_search``   -- exact top-k inner products by metric trees
* ``simhash_dedup``   -- near copies by SimHash and Golay-code keys
* ``chat``            -- chats formatted as prefix-target examples
* ``packing``         -- documents packed into fixed-length sequences
* ``line_dedup``      -- repeated runs of lines found by winnowing
* ``manifest``        -- Merkle tree over documents, with a proof for each
* ``phrases``         -- words that belong together, by language
* ``minhash_dedup``   -- near copies by the overlap of their word shingles

Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so that workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
