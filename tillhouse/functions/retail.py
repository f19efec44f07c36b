"""Business definitions: bands, segments, margins and discounts."""

from __future__ import annotations

from tillhouse.functions.numbers import to_money, percent
from tillhouse.functions.sql import case_when
from tillhouse.functions.times import age_in_years

# Inclusive upper bound of each band.
AGE_GROUPS = {"18-24": 24, "25-34": 34, "35-44": 44, "45-54": 54, "55-64": 64}
STOCK_STATUSES = {"Out of Stock": 0, "Low Stock": 10, "Medium Stock": 50}
STOCK_RISK_BANDS = {"stockout": 0, "critical": 10, "low": 50, "healthy": 200}
DISCOUNT_BANDS = {"Low Discount (1-10%)": 10, "Medium Discount (11-20%)": 20}

# Minimum spend for each customer segment.
VALUE_SEGMENTS = {"VIP": 5000, "Premium": 2000, "Regular": 500}


def _upper_bound_cases(value: str, bands: dict[str, int]) -> list[tuple[str, str]]:
    return [(f"{value} <= {upper_bound}", band) for band, upper_bound in bands.items()]


def full_name(first_name: str, last_name: str) -> str:
    return f"concat_ws(' ', {first_name}, {last_name})"


def age_group(birth_date: str, as_of: str) -> str:
    age_cases = _upper_bound_cases(age_in_years(birth_date, as_of), AGE_GROUPS)
    return case_when([(f"{birth_date} IS NULL", "Unknown"), *age_cases], "65+")


def stock_status(quantity: str) -> str:
    return case_when(_upper_bound_cases(quantity, STOCK_STATUSES), "In Stock")


def stock_risk_band(quantity: str) -> str:
    return case_when(_upper_bound_cases(quantity, STOCK_RISK_BANDS), "high")


def discount_band(discount_percent: str) -> str:
    no_discount_case = (f"coalesce({discount_percent}, 0) = 0", "No Discount")
    return case_when(
        [no_discount_case, *_upper_bound_cases(discount_percent, DISCOUNT_BANDS)],
        "High Discount (>20%)",
    )


def value_segment(spend: str) -> str:
    return case_when(
        (
            (f"{spend} >= {min_spend}", segment)
            for segment, min_spend in VALUE_SEGMENTS.items()
        ),
        "New",
    )


def category_or_unknown(category: str) -> str:
    return f"coalesce({category}, 'Unknown')"


def profit_margin(price: str, cost: str) -> str:
    """Return a product's margin as a percentage of its price; 0 unless the price is positive."""
    return to_money(f"if({price} > 0, {percent(f'{price} - {cost}', price, 18)}, 0)")


def gross_margin(profit: str, revenue: str) -> str:
    """Return profit as a percentage of revenue; 0 when revenue is zero."""
    return to_money(f"coalesce({percent(profit, revenue, 18)}, 0)")


def discount_amount(amount: str, discount_percent: str) -> str:
    """Return the discount rounded half-up to cents, treating a null percentage as 0."""
    return f"cast({amount} * coalesce({discount_percent}, 0) * 0.01 AS decimal(12,2))"
