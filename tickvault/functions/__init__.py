"""Column expressions shared by batch and stream operators (all built-ins)."""

from tickvault.functions.timetext import format_time, parse_time_text, seconds_between
from tickvault.functions.ticks import decode_ticks, encode_tick, parse_close_text
from tickvault.functions.batches import pack_slice, parse_payload

__all__ = [
    "format_time", "parse_time_text", "seconds_between",
    "decode_ticks", "encode_tick", "parse_close_text",
    "pack_slice", "parse_payload",
]
