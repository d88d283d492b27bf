"""Training-data operators: clean, de-duplicate, scan, tokenize and pack a text corpus with Spark.

Every operator is a function of DataFrames.  Tables of documents need the columns ``doc_id`` and
``text``; other columns are ignored, whatever their names, and rows without a ``doc_id`` are left
out.  Intermediate tables and files go to the folder named in ``spark.checkpoint.dir``, which the
driver and all executors must share.

* ``quality``       document quality scores from random Fourier features and ridge regression
* ``exact_dedup``   persistent, bucketed index of text digests
* ``simhash``       near-duplicate classes by fingerprint distance
* ``repeats``       removal of passages that occur more than once
* ``secret_scan``   credentials in texts, with a ledger of what was scanned before
* ``packing``       training sequences of several lengths
* ``token_files``   seekable, checksummed token files
* ``pieces``        SentencePiece encoding and decoding
* ``neighbours``    nearest vectors by inner product
* ``warc``          web archives, written and read with verified record boundaries
* ``sharding``      shuffled shards of equal size, computable from row numbers
* ``spelling``      spelling variants of words, by letter counts
* ``phrases``       phrases of words that belong together
* ``jobs``          one runnable job of ``(spark, folder of tables)`` for each of these
"""
