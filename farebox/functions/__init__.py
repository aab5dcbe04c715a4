"""Column expressions used by the jobs; all run inside the JVM."""

from farebox.functions.columns import (
    date_parts,
    duration_hours,
    file_month,
    haversine_distance,
    money_sum,
    ntz,
    date_lit,
    number_text,
    round_decimal,
    row_fingerprint,
    safe_add,
    safe_divide,
    safe_subtract,
    shift_periods,
    periods_between,
    surrogate_key,
    text_form,
    url_host,
    url_parameter,
    url_path,
    width_bucket,
    year_from_period,
)
