"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage codegen on
the executors; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL = "will_buy_on_return_visit"

# Date windows (inclusive, compared as yyyyMMdd text) of the study: fit on the
# first nine months, evaluate on the next two, score the last month.
DEFAULT_WINDOWS = (
    ("train", "20160801", "20170430"),
    ("evaluate", "20170501", "20170630"),
    ("score", "20170701", "20170801"),
)

# Grades of a ROC AUC, checked in order with strict bounds.
QUALITY_GRADES = ((0.9, "good"), (0.8, "fair"), (0.7, "not great"))
LOWEST_GRADE = "poor"

# Checkout progress codes of a hit: 0 none, 1 product-list click, 2 product
# detail, 3 add to cart, 4 remove from cart, 5 checkout, 6 completed purchase;
# codes up to 8 are known.
MAX_ACTION_CODE = 8


def first_visit() -> Column:
    """A visitor's first session: ``totals.newVisits = 1`` (NULL marks a return visit)."""
    return F.col("totals.newVisits") == 1


def return_purchase() -> Column:
    """A purchase on a return visit: transactions > 0 and ``newVisits`` NULL."""
    return (F.col("totals.transactions") > 0) & F.col("totals.newVisits").isNull()


def has_transactions() -> Column:
    """Any recorded transaction count, including 0."""
    return F.col("totals.transactions").isNotNull()


def null_as(col: str | Column, default) -> Column:
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(default))


def integer_code(text: Column) -> Column:
    """Text read as an integer (optional sign, digits only); NULL otherwise."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def hits_count() -> Column:
    """Number of hits of a session (NULL when ``hits`` is NULL).

    Counted on one leaf path so that the scan does not read every hit field.
    """
    return F.size(F.col("hits.eCommerceAction.action_type"))


def has_hits() -> Column:
    return F.coalesce(hits_count() > 0, F.lit(False))


def session_progress() -> Column:
    """Largest integer action code over a session's hits; NULL if none is valid."""
    codes = F.transform(F.col("hits.eCommerceAction.action_type"), integer_code)
    return F.array_max(codes)


def money(millionths: Column) -> Column:
    """Millionths of a currency unit to units, rounded to cents half away from zero.

    Computed in decimal arithmetic so the result does not depend on the
    order in which partial sums were added.
    """
    units = millionths.cast("decimal(38,0)") / F.lit(1000000).cast("decimal(38,0)")
    return F.round(units, 2).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """``100 × numerator / denominator``, NULL when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def quality_grade(auc: Column) -> Column:
    """Grade of a ROC AUC; a NULL AUC grades as the lowest."""
    expr = None
    for bound, grade in QUALITY_GRADES:
        expr = F.when(auc > bound, grade) if expr is None else expr.when(auc > bound, grade)
    return expr.otherwise(LOWEST_GRADE)


def split_of(date: Column, windows=DEFAULT_WINDOWS) -> Column:
    """Name of the window holding a yyyyMMdd date (inclusive bounds), NULL if none."""
    expr = None
    for name, start, end in windows:
        cond = date.between(start, end)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def in_windows(date: Column, windows=DEFAULT_WINDOWS) -> Column:
    """Predicate form of :func:`split_of`, written so parquet can push it down."""
    cond = None
    for _, start, end in windows:
        c = (date >= start) & (date <= end)
        cond = c if cond is None else (cond | c)
    return cond


def session_id(sep: str = "-") -> Column:
    """``fullVisitorId`` + sep + ``visitId`` as decimal text; NULL if either is NULL."""
    return F.concat(F.col("fullVisitorId"), F.lit(sep), F.col("visitId").cast("string"))


def sigmoid(logit: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))


def content_fingerprint(*cols: str) -> Column:
    """96-bit fingerprint of the full content of ``cols``, nested values and NULLs included.

    The columns are rendered as JSON with NULL fields kept (Spark's hash
    functions skip NULLs, so ``(NULL, 5)`` and ``(5, NULL)`` would collide) and
    the text is hashed twice with independent functions.  Comparing rows by
    fingerprint shuffles 12 bytes per row instead of whole nested sessions.
    """
    text = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return F.struct(F.xxhash64(text).alias("h64"), F.hash(text).alias("h32"))
