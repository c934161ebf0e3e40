"""Date ranges, cutoffs and limits used by the predefined queries."""

from datetime import date

from listinglake.months import Month

EXPORT_MONTH = Month("202602")
REPORTED_MONTHS = (Month("202301"), Month("202606"))
INVENTORY_MONTHS = (Month("202401"), Month("202603"))

# Exclusive file arrival cutoff for each incremental combine run; None includes all files.
INCREMENTAL_RUNS = (date(2025, 1, 1), date(2025, 9, 1), None, None)
SECOND_UPDATE_BATCH_FROM = date(2026, 5, 1)

PRICE_MODEL_CUTOFF = date(2025, 10, 1)
QUICK_SALE_CUTOFF = date(2025, 9, 1)
QUICK_SALE_END = date(2026, 3, 1)

# End of the observation window: the date the records were delivered.
OBSERVED_UNTIL = date(2026, 3, 31)
LOCAL_ENCODING = "windows-1252"

TOP_OFFICES = 10
SAMPLED_ROWS_PER_FILE = 20
PRICE_PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
