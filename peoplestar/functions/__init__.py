"""Column-expression helpers shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation.
"""

from peoplestar.functions.columns import (
    blank_aware_diff,
    business_key,
    date_key,
    null_as_empty,
    ratio,
)
from peoplestar.functions.people import (
    AGE_BANDS,
    ATTRITION_CATEGORIES,
    ATTRITION_CATEGORY_ORDER,
    age_band,
    age_in_years,
    attrition_category,
    attrition_category_sort,
)

__all__ = [
    "AGE_BANDS",
    "ATTRITION_CATEGORIES",
    "ATTRITION_CATEGORY_ORDER",
    "age_band",
    "age_in_years",
    "attrition_category",
    "attrition_category_sort",
    "blank_aware_diff",
    "business_key",
    "date_key",
    "null_as_empty",
    "ratio",
]
