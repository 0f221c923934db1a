"""Preparing text for language-model training.

Each module holds one operator over a table of documents (or chat turns) and,
where a ready-made job exists, a function of ``(spark, data_dir)`` that applies
it to the ``documents`` table below ``data_dir``:

- ``exact_dedup``    equal texts: one row of each group stays
- ``ngram_join``     near copies by Jaccard similarity of word shingles
- ``fingerprints``   SimHash fingerprints and search within a Hamming radius
- ``language_id``    language of a document, from a recurrent byte model
- ``secret_scan``    credentials and random strings
- ``license_scan``   licence notices
- ``context_tree``   code length of a text under context-tree weighting
- ``byte_pairs``     byte-pair encoding and decoding
- ``chat_format``    chat rendering with a loss mask
- ``packing``        token sequences of power-of-two length
- ``spelling``       rare words one edit away from frequent ones
- ``manifest``       Merkle tree over a dataset, with a proof for each document
- ``mixing``         sources mixed to target weights and dealt out to shards

No operator needs more memory per task than a batch of rows and a bounded
cache. Intermediate tables go below ``spark.checkpoint.dir``.
"""
