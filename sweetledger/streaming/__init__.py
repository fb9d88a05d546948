"""Structured Streaming versions of the cost and sales figures.

The sales streams keep a stateful aggregate in Spark's checkpointed state store and, per
micro-batch, upsert the changed keys' absolute figures into a keyed Parquet table
(``sweetledger.sources.tables.KeyedTable``). The cost stream folds each micro-batch into
its stored table, which remembers each stream's last batch. Either way a
batch replayed after a failure leaves the same result, so no input row is lost or
counted twice.
"""
