"""Business rules that define what counts as a sale."""

from dataclasses import dataclass
from decimal import Decimal

# Values of the line_type column.
SALE = "sale"
CANCELLATION = "cancellation"
ADJUSTMENT = "adjustment"
LINE_TYPES = (SALE, CANCELLATION, ADJUSTMENT)

# Values of the reject_reason column.
EXACT_DUPLICATE = "exact_duplicate"
NON_PRODUCT = "non_product_stock_code"
REJECT_REASONS = (EXACT_DUPLICATE, NON_PRODUCT)


@dataclass(frozen=True)
class Rules:
    """Retailer-specific configuration. Use the same instance for every layer of a warehouse.

    Attributes:
        cancellation_prefix: Invoice number prefix that identifies a cancellation.
        product_code_pattern: Regex for product stock codes. Other codes are fees, vouchers or invalid values.
        guest_member: Customer key shared by all lines without a customer ID.
        missing_description: Placeholder for products with no description on any line.
        home_market: Country whose sales count as domestic.
        unallocated_markets: Country values that do not represent a real market.
        fiscal_start_month: First month of the fiscal year, from 1 to 12.
        min_file_bytes: Size below which a source file is considered truncated, unless it specifies its own minimum.
        amount_tolerance: Maximum revenue difference allowed when reconciling two layers.
    """

    cancellation_prefix: str = "C"
    product_code_pattern: str = "^[0-9]{5}"
    guest_member: str = "UNKNOWN"
    missing_description: str = "(no description)"
    home_market: str = "United Kingdom"
    unallocated_markets: tuple[str, ...] = ("Unspecified", "European Community")
    fiscal_start_month: int = 4
    min_file_bytes: int = 40_000_000
    amount_tolerance: Decimal = Decimal("0.01")

    def __post_init__(self) -> None:
        if not 1 <= self.fiscal_start_month <= 12:
            raise ValueError(
                f"fiscal_start_month must be from 1 to 12, not {self.fiscal_start_month}"
            )


DEFAULT_RULES = Rules()
