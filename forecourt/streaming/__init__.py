"""Streaming jobs that ingest files as they arrive in a directory.

Each job accepts an `IngestConfig` with `inbox`, the directory to watch, and `every`, a trigger interval such as
'1 minute'. With an interval, the job runs until stopped; without one, it processes the data that has arrived
since its last run and returns its table. Without an inbox, it reads the raw table in `source`.
"""
