"""Structured Streaming jobs for incoming archives and the update feed.

Each ``*_writer`` function turns a streaming DataFrame into a configured ``DataStreamWriter``, to
which the caller adds a trigger. Outputs are versioned by micro-batch, so a batch replayed after a
failure is stored exactly once. No stream uses a watermark, because late updates must not be dropped.

A ``stream_*`` job processes the new files in its ``inbox`` and returns the stream's current result,
so it can run on a schedule. Without an inbox, it replays the stored table, restarting partway through.
"""
