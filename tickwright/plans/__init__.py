"""Batch jobs that read input tables from a data directory, apply operators and return a result.

Jobs with an `output` parameter also write tables to that directory, which defaults to a new one in
the cluster's shared scratch space. Reruns against the same directory are idempotent.
"""
