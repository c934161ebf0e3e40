"""The two datasets that are exported each month: new listings and closed sales."""

from __future__ import annotations

from dataclasses import dataclass

from listinglake.fields import LISTING_HEADER, SOLD_FIELDS

CLOSED = "Closed"
RESIDENTIAL = "Residential"


@dataclass(frozen=True)
class Dataset:
    """Record filter, file naming and column layout for a dataset.

    Records are filtered by ``status`` (``None`` accepts any) and partitioned by the month of
    ``date_field``. To customize file names, use ``dataclasses.replace(SOLD, prefix=...)``.
    """

    name: str
    prefix: str
    header: tuple[str, ...]
    date_field: str
    price_field: str
    status: str | None = None

    @property
    def fields(self) -> tuple[str, ...]:
        """The header's column names, deduplicated in order."""
        return tuple(dict.fromkeys(self.header))

    @property
    def pattern(self) -> str:
        """The glob pattern matching the dataset's files."""
        return f"{self.prefix}*.csv"

    @property
    def history_file(self) -> str:
        """The file name of the combined residential history."""
        return f"combined_{self.name}_residential.csv"

    def month_file(self, month_label: str) -> str:
        """Return the file name of a monthly export."""
        return f"{self.prefix}{month_label}.csv"


SOLD = Dataset("sold", "Sold", SOLD_FIELDS, "CloseDate", "ClosePrice", CLOSED)
LISTINGS = Dataset(
    "listings", "Listing", LISTING_HEADER, "ListingContractDate", "ListPrice"
)
DATASETS = (SOLD, LISTINGS)
