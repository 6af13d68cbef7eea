"""Structured Streaming jobs that keep the ledger and its derived tables up to date."""

from spendlens.streaming.ledger import (
    append_landed_files,
    append_published_lines,
    replace_windows,
)
from spendlens.streaming.runner import watch
from spendlens.streaming.totals import maintain_flags, maintain_report_totals

__all__ = ["STREAMS", "watch"]

# Maps each job name to its input source and the function that starts the stream.
STREAMS = {
    "files": ("raw_files", append_landed_files),
    "lines": ("provider_lines", append_published_lines),
    "windows": ("export_responses", replace_windows),
    "totals": ("provider_lines", maintain_report_totals),
    "flags": ("ledger_lines", maintain_flags),
}
