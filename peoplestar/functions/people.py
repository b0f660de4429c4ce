"""HR-specific derivations: attrition category, its sort order, age and age band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exit reason -> attrition category. Reasons not listed map to NULL.
ATTRITION_CATEGORIES: dict[str, str] = {
    "Resignation": "Voluntary",
    "Better Opportunity": "Voluntary",
    "Relocation": "Voluntary",
    "Personal Reasons": "Voluntary",
    "Performance": "Involuntary",
    "Redundancy": "Involuntary",
    "Mutual Agreement": "Involuntary",
    "Retirement": "Retirement",
    "Contract End": "Contract End",
}

# Funnel stage order of the attrition categories.
ATTRITION_CATEGORY_ORDER: dict[str, int] = {
    "Voluntary": 1,
    "Involuntary": 2,
    "Retirement": 3,
    "Contract End": 4,
}

# Age bands as (label, lowest age in the band); each band runs to the next one's lowest age.
AGE_BANDS: list[tuple[str, int]] = [
    ("<25", 0),
    ("25-34", 25),
    ("35-44", 35),
    ("45-54", 45),
    ("55-64", 55),
    ("65+", 65),
]


def _lookup(c: Column, mapping: dict) -> Column:
    out = F.lit(None)
    for key, value in mapping.items():
        out = F.when(c == F.lit(key), F.lit(value)).otherwise(out)
    return out


def attrition_category(exit_reason: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Exact, case-sensitive mapping of an exit reason to its attrition category."""
    c = F.col(exit_reason) if isinstance(exit_reason, str) else exit_reason
    return _lookup(c, mapping or ATTRITION_CATEGORIES).cast("string")


def attrition_category_sort(category: Column | str) -> Column:
    c = F.col(category) if isinstance(category, str) else category
    return _lookup(c, ATTRITION_CATEGORY_ORDER).cast("int")


def age_in_years(birth: Column | str, as_of: Column | str) -> Column:
    """Completed years of age on ``as_of``.

    Counts year boundaries and takes one off when the birthday of ``as_of``'s
    year is still ahead. ``add_months`` clamps 29 February to 28 February in
    common years, which is the birthday rule used for leap-day births.
    """
    b = F.col(birth) if isinstance(birth, str) else birth
    a = F.col(as_of) if isinstance(as_of, str) else as_of
    years = F.year(a) - F.year(b)
    return F.when(F.add_months(b, years * 12) > a, years - 1).otherwise(years)


def age_band(age: Column | str) -> Column:
    c = F.col(age) if isinstance(age, str) else age
    out = F.lit(None).cast("string")
    for label, low in AGE_BANDS:
        out = F.when(c >= F.lit(low), F.lit(label)).otherwise(out)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(out)
