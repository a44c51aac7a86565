"""Structured Streaming variants of the batch jobs.

Every stream reads landed files with a declared schema and hands each
micro-batch to the same batch operators through ``foreachBatch``.  Each batch
writes its own ``batch_id=<n>`` folder with overwrite semantics, so a batch
replayed after a failure rewrites exactly its own output: together with the
checkpointed source offsets this gives exactly-once results and restart
without loss or repeats.  Current state is then a fold over those outputs.
"""
