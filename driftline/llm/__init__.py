"""Operators that prepare a text corpus for training a language model.

=================== ==========================================================================
``quality``         Scores documents with a support vector machine on Naive Bayes features.
``class_lm``        Scores documents with a class-based bigram model.
``repeats``         Deduplicates substrings across the corpus using suffix arrays.
``language``        Identifies document language using error-correcting output codes.
``toxicity``        Tags toxic spans with a conditional random field.
``decontamination`` Detects and removes benchmark contamination.
``simhash``         Clusters near-duplicate documents.
``packing``         Packs tokenized documents into training sequences using best-fit packing.
``search``          Runs exact maximum inner product search over vectors.
``urls``            Allows or blocks URLs using rules and logistic regression.
=================== ==========================================================================

``queries`` applies each operator to a folder of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
