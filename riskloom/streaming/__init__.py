"""Structured Streaming jobs. Each takes a stream and an output directory and returns a `StreamJob`.

The jobs use no watermarks because labels and corrections arrive days late and must not be dropped. State therefore
grows with the number of keys and is stored in RocksDB.
"""
