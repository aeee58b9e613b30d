"""Column expressions used by the plans.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from tripmart.functions.text import (
    decimal_half_up,
    flight_code,
    grouped_number,
    plain_number,
    name_token,
    strip_breaks,
)
from tripmart.functions.time import (
    business_day,
    day_bounds,
    day_text,
    epoch_day,
    iso_day,
    on_day,
    time_text,
    wall_clock,
)

__all__ = [
    "business_day",
    "day_bounds",
    "day_text",
    "decimal_half_up",
    "epoch_day",
    "flight_code",
    "grouped_number",
    "plain_number",
    "iso_day",
    "name_token",
    "on_day",
    "strip_breaks",
    "time_text",
    "wall_clock",
]
