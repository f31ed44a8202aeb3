"""Column expressions shared by the operators.  All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from tillroll.functions.calendar import (calendar_day, day_after, elapsed_days,
                                         invoice_month, ntz_literal)
from tillroll.functions.coerce import (customer_id_text, decimal_from_text,
                                       decimal_from_value, timestamp_from_text)
from tillroll.functions.scoring import (SEGMENT_NAMES, quintile_cut_positions, rfm_code,
                                        segment_of)

__all__ = [
    "calendar_day", "day_after", "elapsed_days", "invoice_month", "ntz_literal",
    "customer_id_text", "decimal_from_text", "decimal_from_value",
    "timestamp_from_text", "SEGMENT_NAMES",
    "quintile_cut_positions", "rfm_code", "segment_of",
]
