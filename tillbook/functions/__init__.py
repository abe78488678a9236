"""Column expressions: cleaning, typed parsing, labels and printed addresses."""

from tillbook.functions.columns import (
    address_line_1,
    address_line_2,
    buyer_label,
    changed,
    clean,
    full_name,
    is_blank,
    is_digits,
    strip_cr,
    to_date_any,
    to_id,
    to_int,
    to_money,
    to_zip,
    zip5,
)
from tillbook.functions.collect import id_range, large_groups, ordered_distinct_concat, sorted_objects

__all__ = [
    "address_line_1", "address_line_2", "buyer_label", "changed", "clean", "full_name",
    "is_blank", "is_digits", "strip_cr", "to_date_any", "to_id", "to_int", "to_money",
    "to_zip", "zip5", "id_range", "large_groups", "ordered_distinct_concat", "sorted_objects",
]
