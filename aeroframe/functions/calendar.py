"""Season and weekday labels of a departure time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Northern-hemisphere seasons by month; every other month, and a missing
# departure, is autumn.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)
OTHER_SEASON = "Autumn"


def season_of_month(month: Column) -> Column:
    """Season label of a month number; NULL or any month outside the three lists is Autumn."""
    return (
        F.when(month.isin(*WINTER_MONTHS), "Winter")
        .when(month.isin(*SPRING_MONTHS), "Spring")
        .when(month.isin(*SUMMER_MONTHS), "Summer")
        .otherwise(OTHER_SEASON)
    )


def departure_season(departure: Column | str) -> Column:
    """Season of a departure timestamp, by its month in the session time zone."""
    departure = F.col(departure) if isinstance(departure, str) else departure
    return season_of_month(F.month(departure))


def departure_weekday(departure: Column | str) -> Column:
    """Full English weekday name (Monday ... Sunday) of a departure; NULL when it is NULL."""
    departure = F.col(departure) if isinstance(departure, str) else departure
    return F.date_format(departure, "EEEE")
