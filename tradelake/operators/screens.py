"""Security screens: exact equality tests on the stored securities table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Screen:
    """Three equality tests; case and spaces count and NULL never passes."""

    is_traded: int = 1
    group: str = "stock_shares"
    primary_boardid: str = "TQBR"

    def condition(self):
        # Equality with a NULL side is NULL, which a filter treats as false.
        return (
            (F.col("is_traded") == F.lit(self.is_traded))
            & (F.col("group") == F.lit(self.group))
            & (F.col("primary_boardid") == F.lit(self.primary_boardid))
        )


# The default screen: traded shares whose primary board is the main board.
MAIN_BOARD_SHARES = Screen()


def security_screen(securities: DataFrame, screen: Screen = MAIN_BOARD_SHARES) -> DataFrame:
    return securities.filter(screen.condition())


def distinct_keys(securities: DataFrame, screen: Screen = MAIN_BOARD_SHARES) -> DataFrame:
    """Distinct secids passing the screen; each becomes one page task."""
    return security_screen(securities, screen).select("secid").filter(F.col("secid").isNotNull()).distinct()
