"""Reading and writing the retail tables with explicit schemas."""

from tillroll.sources.layout import RetailSource
from tillroll.sources.tables import (append_rows, empty_frame, live_as_raw,
                                     merge_sheets, open_partitions, read_live, read_optional,
                                     read_sheet, read_table, union_sheets, write_table)

__all__ = ["RetailSource", "append_rows", "empty_frame", "live_as_raw",
           "merge_sheets", "open_partitions",
           "read_live", "read_optional", "read_sheet", "read_table",
           "union_sheets", "write_table"]
