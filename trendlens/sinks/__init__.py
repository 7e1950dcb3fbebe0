"""Writers for report documents."""

from trendlens.sinks.json_report import write_json_document

__all__ = ["write_json_document"]
