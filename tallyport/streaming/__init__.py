"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a storage location and returns a ``DataStreamWriter``
that checkpoints to that location. Pass it to ``delivery.run_available_now`` to process all
available data and stop, or to ``delivery.start`` to keep it running.
"""
