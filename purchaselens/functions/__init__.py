"""Column expressions: time parsing, day arithmetic, flags and recodes."""

from purchaselens.functions.columns import (
    calendar_parts, elapsed_days, epoch_day, flag_columns, recode_levels, round_hundredths,
    row_total, utc_date, utc_text,
)
from purchaselens.functions.timeparse import parse_event_time
