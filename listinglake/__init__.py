"""Monthly real-estate exports on Spark: paginated feed, monthly CSVs, residential histories."""

from listinglake.datasets import DATASETS, LISTINGS, SOLD, Dataset
from listinglake.months import Month

__all__ = ["DATASETS", "LISTINGS", "SOLD", "Dataset", "Month"]
