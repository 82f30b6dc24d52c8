"""Streaming jobs that update tables incrementally.

Each job takes a session and a data folder. It processes the available files and returns its
table; given a trigger `interval` such as "10 seconds", it keeps polling for new files. Its
checkpoint is stored in `output`, so rerunning it with the same folder resumes where it stopped.

Late data is never dropped, so there is no watermark to expire state. Jobs that need per-tick state
store it in tables rather than on the executors. These are partitioned by hour and sorted by time,
so a micro-batch reads only the pages near its own timestamps. Every write is an upsert of values
recomputed from that state, never an increment, so replaying a micro-batch is idempotent.
"""
