"""Column-level helpers shared by the operators."""

from gridwatch.functions.text import (
    CRITICAL_FLAGS,
    blank_to_null,
    close_text,
    flag_text,
    is_critical_flag,
    markdown_escape,
    nfc,
    parse_wall_time,
    set_name,
    trim_space,
)
from gridwatch.functions.time import (
    as_instant,
    epoch_micros,
    epoch_seconds,
    exact_minutes,
    from_epoch_seconds,
    instant_lit,
    run_id_of,
    whole_minutes,
)

__all__ = [
    "CRITICAL_FLAGS",
    "as_instant",
    "blank_to_null",
    "close_text",
    "epoch_micros",
    "epoch_seconds",
    "exact_minutes",
    "flag_text",
    "from_epoch_seconds",
    "instant_lit",
    "is_critical_flag",
    "markdown_escape",
    "nfc",
    "parse_wall_time",
    "run_id_of",
    "set_name",
    "trim_space",
    "whole_minutes",
]
