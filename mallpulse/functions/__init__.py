"""Scalar column expressions: names, costs, quantities, times and ages."""

from mallpulse.functions.clock import (TICKS_PER_DAY, age_in_years, as_timestamp, format_ticks,
                                       parse_time_of_day, valid_ticks)
from mallpulse.functions.text import (cost_status, name_key, parse_amount, parse_cost,
                                      parse_quantity, quantity_status, strip_space, trimmed_length)

__all__ = ["TICKS_PER_DAY", "age_in_years", "as_timestamp", "cost_status", "format_ticks",
           "name_key", "parse_amount", "parse_cost", "parse_quantity", "parse_time_of_day",
           "quantity_status", "strip_space", "trimmed_length", "valid_ticks"]
