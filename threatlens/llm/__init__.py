"""Text preprocessing for language model training.

``language``     language identification using string kernels
``quality``      line-level cleaning followed by document statistics
``toxicity``     boosted trees over lexicon and style features
``jaccard``      near-duplicate detection using an exact n-gram Jaccard join
``passages``     duplicate passage detection using collinear chaining
``mixing``       source mixing to target weights using Sainte-Laguë apportionment
``packing``      best-fit packing into sequences of several lengths
``token_files``  bit-packed token ids with random access
``chat``         reply trees formatted as conversations
``neighbours``   nearest neighbour search using random-projection forests
``queries``      entry points for each operator, taking ``(spark, data_dir)``

Nothing else in the library imports this package.
"""
