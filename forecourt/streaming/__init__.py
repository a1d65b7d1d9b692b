"""Structured Streaming jobs that keep warehouse tables up to date.

Each ``build_*_writer`` function takes any streaming DataFrame and returns an unstarted writer, so
the caller can choose the source and the trigger. Each ``stream_`` job runs one of these writers
over the files that have arrived since its last run, and returns the stored result.

No job uses a watermark, because late rows must never be dropped. Checkpoints are stored in the
warehouse, so a job restarted on the same warehouse resumes where it stopped. Streams read from an
append-only directory: ``feed`` if given, otherwise the source. A warehouse overwrites its tables
in full, so it can supply the other inputs but not the feed. Reloading it does not affect streams.
"""
