"""Column expressions that turn violation counts into rates, printed rates and verdicts.

All arithmetic that decides a printed digit or a verdict is exact: truncation uses
integer division and the threshold comparison uses decimals, so a fraction equal to
the threshold passes and 2/12 prints as 16.6, never 16.7.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.01


def _long(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("long")


def referential_denominator(n_rows: Column | str, n_fks: Column | str) -> Column:
    """Foreign key cells of a table: rows times the number of counted keys, at least one."""
    return _long(n_rows) * F.greatest(_long(n_fks), F.lit(1).cast("long"))


def error_rate(errors: Column | str, denominator: Column | str) -> Column:
    """Untruncated percentage ``100 * errors / denominator``; 0.0 for an empty table."""
    d = _long(denominator)
    return F.when(d == 0, F.lit(0.0)).otherwise(_long(errors) * F.lit(100.0) / d)


def entity_error_rate(errors: Column | str, n_rows: Column | str) -> Column:
    """Entity errors as an untruncated percentage of the table's rows."""
    return error_rate(errors, n_rows)


def referential_error_rate(
    errors: Column | str, n_rows: Column | str, n_fks: Column | str
) -> Column:
    """Referential errors as an untruncated percentage of the table's foreign key cells."""
    return error_rate(errors, referential_denominator(n_rows, n_fks))


def truncate_rate(errors: Column | str, denominator: Column | str, decimals: int = 1) -> Column:
    """The percentage cut toward zero to ``decimals`` places, computed exactly.

    ``floor(10**(2+decimals) * errors / denominator) / 10**decimals`` with the division
    done on integers: ``a - pmod(a, d)`` is an exact multiple of ``d``, so the quotient
    is exact in a double. 0.0 for an empty table.
    """
    d = _long(denominator)
    scaled = _long(errors) * F.lit(10 ** (2 + decimals)).cast("long")
    whole = (scaled - F.pmod(scaled, d)) / d
    return F.when(d == 0, F.lit(0.0)).otherwise(whole / F.lit(float(10**decimals)))


def threshold_literal(threshold: float) -> Column:
    """The threshold as an exact decimal (0.01 is one hundredth, not a binary fraction)."""
    return F.lit(Decimal(str(threshold)))


def exceeds(errors: Column | str, denominator: Column | str, threshold: float | Column) -> Column:
    """True when ``errors / denominator > threshold`` exactly; False for an empty table.

    ``threshold`` is a float or a decimal Column (see ``threshold_literal``).
    """
    t = threshold if isinstance(threshold, Column) else threshold_literal(threshold)
    limit = t * _long(denominator).cast("decimal(20,0)")
    return F.when(_long(denominator) == 0, F.lit(False)).otherwise(
        _long(errors).cast("decimal(20,0)") > limit
    )


def threshold_verdict(entity_exceeds: Column, referential_exceeds: Column) -> Column:
    """'N' when either untruncated fraction is strictly above the threshold, else 'Y'.

    A null entity side (no surviving key column) leaves the verdict to the other side.
    """
    failed = F.coalesce(entity_exceeds, F.lit(False)) | F.coalesce(referential_exceeds, F.lit(False))
    return F.when(failed, F.lit("N")).otherwise(F.lit("Y"))


def score(
    n_rows: str = "n_rows",
    entity_errors: str = "entity_errors",
    referential_errors: str = "referential_errors",
    n_fks: str = "n_fks",
    threshold: float = DEFAULT_THRESHOLD,
) -> list[Column]:
    """The three report columns computed from per-table counts."""
    ref_denominator = referential_denominator(n_rows, n_fks)
    return [
        truncate_rate(entity_errors, n_rows).alias("entityError"),
        truncate_rate(referential_errors, ref_denominator).alias("referentialError"),
        threshold_verdict(
            exceeds(entity_errors, n_rows, threshold),
            exceeds(referential_errors, ref_denominator, threshold),
        ).alias("OK"),
    ]
