"""Column expressions shared by the operators."""

from caseload.functions.dates import (
    last_update_layout,
    parse_label_date,
    parse_last_update,
    parse_observation_date,
)
from caseload.functions.measures import (
    active_cases,
    country_key,
    is_complete,
    missing_measures,
    mortality_category,
    mortality_rate,
    recovery_rate,
    scale_units,
)
from caseload.functions.text import fold_text, nfc, request_url

__all__ = [
    "active_cases",
    "country_key",
    "fold_text",
    "is_complete",
    "last_update_layout",
    "missing_measures",
    "mortality_category",
    "mortality_rate",
    "nfc",
    "parse_label_date",
    "parse_last_update",
    "parse_observation_date",
    "recovery_rate",
    "request_url",
    "scale_units",
]
