"""Preparing document collections for language-model training.

Each module holds one operator that takes and returns DataFrames:

* ``bpe``              byte-pair encoding and decoding of whole texts;
* ``fingerprints``     weighted document fingerprints and their likeness;
* ``chat``             training examples from conversations;
* ``toxicity``         scoring texts with a weighted clause grammar;
* ``licenses``         finding licence texts and notices;
* ``pii``              personal data and the terms that give it away;
* ``mixing``           repeating documents to reach target source weights;
* ``exact_dedup``      groups of equal texts;
* ``near_dedup``       groups of texts with close SimHash fingerprints;
* ``line_templates``   lines that repeat across documents, variable fields aside;
* ``hard_negatives``   vectors of another label that are nearly as close as a positive;
* ``importance``       drawing the documents that read most like a target collection;
* ``secret_scan``      credentials, keys and tokens in texts.

``jobs`` applies them to a folder of tables.
"""
