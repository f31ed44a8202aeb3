"""Where the input tables of one store live."""

from __future__ import annotations

from dataclasses import dataclass

#: File names of the base workbook's two sheets, in sheet order, and of the
#: live feed, as exported into one folder.
SHEET_TABLES = ("sheet_2009_2010", "sheet_2010_2011")
LIVE_TABLE = "live_lines"


@dataclass(frozen=True)
class RetailSource:
    """Paths of the workbook sheets (in sheet order) and of the live feed.

    ``live`` may name a path that does not exist yet: a store without live
    sales is not an error.  ``None`` means the live feed is not used at all.
    """

    sheets: tuple[str, ...]
    live: str | None

    @classmethod
    def in_folder(cls, folder: str, with_live: bool = True) -> "RetailSource":
        base = folder.rstrip("/")
        return cls(tuple(f"{base}/{t}.parquet" for t in SHEET_TABLES),
                   f"{base}/{LIVE_TABLE}.parquet" if with_live else None)

    def without_live(self) -> "RetailSource":
        return RetailSource(self.sheets, None)

    def with_live(self, live: str | None) -> "RetailSource":
        return RetailSource(self.sheets, live)
