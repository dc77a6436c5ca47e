"""Column expressions. Every function returns a native Spark Column, so the
work stays inside whole-stage code generation; none needs a Python UDF."""

from aquastat.functions.columns import (
    class_at,
    nan_to_null,
    normalise_category,
    normalise_name,
    normalise_waterbody,
    parse_day_first,
    place_query_first,
    place_query_last,
    read_number,
    row_hash,
    short_label,
    top_class_index,
    top_class_name,
)
from aquastat.functions.verdicts import (
    durbin_watson_verdict,
    icc_verdict,
    moran_verdict,
)
