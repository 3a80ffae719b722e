"""Writers: warehouse partitions, keyed appends, the write-once lake, topics."""

from tickvault.sinks.tables import append_new_keys, overwrite_partitions, read_if_exists

__all__ = ["append_new_keys", "overwrite_partitions", "read_if_exists"]
