"""Streaming versions of the batch tables, updated incrementally as files arrive.

Each job takes a stream from `read_file_stream` and a store, processes all available data, stops,
and returns the stored result. No watermark is used, since late data must never be dropped.
Checkpoints are saved in the store, and a micro-batch replayed after a restart overwrites its own
earlier output, so no row is lost or duplicated.
"""
