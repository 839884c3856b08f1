"""Streaming jobs that incrementally update tables as files arrive.

Sources send corrections weeks later and late rows must not be dropped, so Spark could never safely evict
a key's state. Most jobs therefore keep their state in the output table: each micro-batch is merged into
the affected partitions, and old partitions only cost storage. The two jobs whose rows are final,
``closed_hours`` and ``settlement``, set a lateness cutoff instead and keep bounded state in Spark's state store.
"""
