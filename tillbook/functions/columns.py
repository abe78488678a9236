"""Built-in Column expressions for cleaning and typing raw point-of-sale text.

Every function returns a JVM-side expression, so whole tables are cleaned
inside whole-stage code generation with no Python in the hot path.

Patterns end in ``\\z`` rather than ``$``: Java's ``$`` also matches before a
final line break, and Spark's casts trim whitespace, so ``'12\\n'`` would
otherwise pass as the number 12.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import MAX_PRICE


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def strip_cr(col) -> Column:
    """Drops every trailing carriage return; spaces and case stay."""
    return F.rtrim(_c(col), F.lit("\r"))


def clean(col) -> Column:
    """Trailing carriage returns removed, then the empty string becomes NULL."""
    return F.nullif(strip_cr(col), F.lit(""))


def is_digits(col) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _c(col).rlike(r"^[0-9]+\z")


def to_id(col) -> Column:
    """Cleaned text to a non-negative id: digits only, leading zeros allowed,
    fitting a signed 64-bit long; anything else is NULL."""
    c = _c(col)
    return F.when(is_digits(c), c.try_cast("bigint"))


def to_zip(col) -> Column:
    """Cleaned text of one to five digits to an integer zip (00501 -> 501)."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]{1,5}\z"), c.cast("int"))


def to_money(col) -> Column:
    """Cleaned price text to DECIMAL(6,2).

    Every ``$`` and ``,`` is removed and surrounding spaces are ignored; the
    rest must be a plain decimal number. It is rounded half up to two places
    and is NULL when unreadable or outside DECIMAL(6,2). The value never
    passes through a binary floating type.
    """
    text = F.trim(F.translate(_c(col), "$,", ""))
    exact = F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"),
                   text.try_cast("decimal(38,18)"))
    rounded = F.round(exact, 2)
    return F.when(rounded <= F.lit(MAX_PRICE).cast("decimal(6,2)"),
                  rounded.try_cast("decimal(6,2)"))


def to_int(col) -> Column:
    """Cleaned text to a signed 32-bit count; an optional sign and surrounding
    spaces are allowed, fractions and words give NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^ *[+-]?[0-9]+ *\z"), F.trim(c).try_cast("int"))


# Date layouts accepted in the raw files: year first with dashes, or month
# first with slashes or dashes; month and day take one or two digits.
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z", "M-d-yyyy"),
]

# Zero-date sentinels that mean "no date".
ZERO_DATES = ["0000-00-00", "00/00/0000"]


def to_date_any(col) -> Column:
    """Cleaned text in one of the accepted layouts to a date.

    Zero sentinels, impossible dates (2023-02-30), year 0, a trailing time,
    month names and any other text give NULL.
    """
    c = _c(col)
    parsed = None
    for pattern, layout in DATE_LAYOUTS:
        branch = F.try_to_date(c, layout)
        parsed = (F.when(c.rlike(pattern), branch) if parsed is None
                  else parsed.when(c.rlike(pattern), branch))
    return F.when(~c.isin(*ZERO_DATES) & (F.year(parsed) >= 1), parsed)


def full_name(first, last) -> Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def buyer_label(cid, first, last) -> Column:
    """``id first last``; NULL when any part is NULL."""
    return F.concat(_c(cid).cast("string"), F.lit(" "), _c(first), F.lit(" "), _c(last))


def is_blank(col) -> Column:
    """True for NULL, empty or all-space text."""
    c = _c(col)
    return c.isNull() | (F.trim(c) == F.lit(""))


def address_line_1(address1, address2) -> Column:
    """address1, plus ``' #'`` and the untrimmed address2 unless that is blank."""
    a2 = _c(address2)
    return F.when(is_blank(a2), _c(address1)).otherwise(
        F.concat(_c(address1), F.lit(" #"), a2))


def zip5(col) -> Column:
    """A numeric zip printed as five digits with leading zeros."""
    return F.lpad(_c(col).cast("string"), 5, "0")


def address_line_2(city, state, zip_code) -> Column:
    """``city, state   zip5``, with three spaces before the zip; NULL when any
    part is NULL."""
    return F.concat(_c(city), F.lit(", "), _c(state), F.lit("   "), zip5(zip_code))


def changed(old, new) -> Column:
    """Three-valued ``<>``: NULL on either side is not a change."""
    return _c(old) != _c(new)
