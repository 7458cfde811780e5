"""Lead banding and flag helpers used by staging, enrichment and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(c: Column) -> Column:
    """True iff the text, trimmed of spaces and lower-cased, is 'true'; null is false."""
    return F.coalesce(F.lower(F.trim(c.cast("string"))) == F.lit("true"), F.lit(False))


def lead_temperature(days: Column) -> Column:
    """<=7 hot, <=30 warm, <=90 cool, else cold (null too)."""
    return (F.when(days <= 7, "hot").when(days <= 30, "warm")
            .when(days <= 90, "cool").otherwise("cold"))


def engagement_score(demos: Column, emails: Column, visits: Column, days: Column) -> Column:
    """min(100, 20*demos + 5*emails + 3*visits + recency bonus).

    The bonus is 20 within a week and 10 within two. ``least`` skips nulls, so a
    null count makes the sum unknown and the score 100.
    """
    bonus = F.when(days <= 7, 20).when(days <= 14, 10).otherwise(0)
    total = demos.cast("bigint") * 20 + emails.cast("bigint") * 5 + visits.cast("bigint") * 3 + bonus
    return F.greatest(F.lit(-2**31), F.least(F.lit(100), total)).cast("int")


def company_tier(employees: Column) -> Column:
    return (F.when(employees >= 1000, "enterprise").when(employees >= 200, "mid_market")
            .when(employees >= 50, "smb").otherwise("startup"))


def revenue_band(revenue: Column) -> Column:
    return (F.when(revenue >= 100_000_000, "large").when(revenue >= 10_000_000, "mid")
            .when(revenue >= 1_000_000, "small").otherwise("micro"))


def icp_fit(budget: Column, buying: Column, days: Column) -> Column:
    """Ideal-customer fit: budget, buying stage and active within 30 days; never null."""
    return F.coalesce(budget & buying & (days <= 30), F.lit(False))


def iso_date(c: Column) -> Column:
    """Text read as yyyy-MM-dd, null when unreadable."""
    return F.try_to_date(c, "yyyy-MM-dd")


def typed_date(raw: Column) -> Column:
    """A typed date from the first 10 characters of ``raw``.

    Tried as year-month-day, then month/day/year, then day/month/year; the first
    reading that is a real calendar date wins, else null.
    """
    head = F.substr(raw, F.lit(1), F.lit(10))
    return F.coalesce(F.try_to_date(head, "yyyy-M-d"),
                      F.try_to_date(head, "M/d/yyyy"),
                      F.try_to_date(head, "d/M/yyyy"))


def days_between(start: Column, as_of: Column) -> Column:
    """Whole days from ``start`` to ``as_of``; null or future gives 0."""
    return F.coalesce(F.greatest(F.datediff(as_of, start), F.lit(0)), F.lit(0))
