"""Graph analytics over accounts and their transactions, implemented with joins and aggregations.

Iterative algorithms run eagerly, checkpoint to shared storage, and have no depth limit.
"""
