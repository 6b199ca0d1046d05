"""Security incident, log and attack-session analytics on Apache Spark.

``functions``  column expressions: timestamps, numbers, CSV cells, JSON values, log fields
``sources``    readers and writers: input tables, partitioned datasets, the live feed
``operators``  DataFrame transformations
``ml``         feature encoding, training, tuning and evaluation
``plans``      end-to-end batch jobs, from inputs to published outputs
``streaming``  Structured Streaming jobs
``queries``    every job and report as a function of ``(spark, data_dir)``
``llm``        optional: text preprocessing for language model training
"""

__version__ = "0.1.0"
