"""Tables maintained with Structured Streaming, using the same logic as their batch counterparts.

Scans and events can arrive weeks late and must still be processed, so no stream drops rows by watermark.
State therefore grows with the number of keys; `build_session` stores it off-heap in RocksDB.
"""
