"""Column expressions shared by the jobs. All run inside the JVM."""

from tradelake.functions.blocks import block_rows, quote_bare_numbers, response_block

__all__ = [
    "block_rows",
    "quote_bare_numbers",
    "response_block",
]
