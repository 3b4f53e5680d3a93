"""qalam: Spark-native analytics for labelled Arabic text corpora.

The package cleans and deduplicates corpora of human and machine-written
abstracts, normalizes and stems Arabic text, profiles corpora, builds
stylometric and hashed TF-IDF features, trains and evaluates MLlib
classifiers that tell human from machine text, and scores new documents in
batch or from a checkpointed stream of JSON Lines files.

Layout:

* ``qalam.functions``  -- ``Column -> Column`` text and hashing functions.
* ``qalam.operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``qalam.sources``    -- table readers with declared schemas and sinks.
* ``qalam.streaming``  -- Structured Streaming inbox jobs.
* ``qalam.plans``      -- ready-made jobs over a folder of input tables.
"""

__version__ = "0.1.0"
