"""Read and write WARC web archives (ISO 28500), and derive metadata and plain text from their response records."""

from staylens.llm.warc.derivatives import derive_records
from staylens.llm.warc.files import read_warc, write_warc

__all__ = ["derive_records", "read_warc", "write_warc"]
