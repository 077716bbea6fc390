"""Operators that turn a raw text corpus into training data for language models.

======================  ================================================================
``decontamination``     Benchmark contamination detection with suffix arrays
``repeats``             Passage deduplication, keeping the first occurrence
``simhash``             Near-duplicate document clustering
``neighbours``          Nearest-neighbour search with a small-world graph per shard
``language_id``         Language identification with bit-sliced Bloom filters
``personal_data``       PII detection (addresses, numbers, names) with regexes and a CRF
``secret_scan``         Credential detection with regexes and token efficiency
``toxicity``            Toxic span detection and document scoring with a CRF
``pseudo_likelihood``   Document pseudo-likelihood under a masked language model
``pieces``              SentencePiece encoding and decoding
======================  ================================================================

Document operators return their input with additional columns. Unless documented otherwise, they handle
edge cases the same way: null text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, text
is never truncated, duplicate rows get identical results, and empty input produces empty output.
Other columns pass through unchanged, except that an output column replaces an input column with the
same name.
"""
