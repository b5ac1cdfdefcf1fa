"""Structured Streaming versions of the jobs.

Stateless jobs reuse the batch transforms on a stream. The session gate, the live
statistics and the gesture debounce keep a small state per key with
``applyInPandasWithState``: rows reach a state function unordered and in chunks, so it
sorts them by seq and drops any seq at or below the last one it has taken, which also
makes replays harmless. Finished races are processed in ``foreachBatch``.
"""
