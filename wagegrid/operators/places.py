"""US states named in location texts, by postal code or by full name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.functions import jvm_trim

# Postal codes and names of the 50 US states and the District of Columbia.
US_STATES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas", "CA": "California", "CO": "Colorado",
    "CT": "Connecticut", "DE": "Delaware", "DC": "District of Columbia", "FL": "Florida", "GA": "Georgia",
    "HI": "Hawaii", "ID": "Idaho", "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas", "KY": "Kentucky",
    "LA": "Louisiana", "ME": "Maine", "MD": "Maryland", "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota",
    "MS": "Mississippi", "MO": "Missouri", "MT": "Montana", "NE": "Nebraska", "NV": "Nevada", "NH": "New Hampshire",
    "NJ": "New Jersey", "NM": "New Mexico", "NY": "New York", "NC": "North Carolina", "ND": "North Dakota",
    "OH": "Ohio", "OK": "Oklahoma", "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island",
    "SC": "South Carolina", "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VT": "Vermont",
    "VA": "Virginia", "WA": "Washington", "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
}
COUNTRY = "united states"


def region_name(location: str | Column) -> Column:
    """The last item of a location in lower case, leaving out the country United States; NULL if
    nothing else is named."""
    text = F.col(location) if isinstance(location, str) else location
    items = F.filter(F.transform(F.split(F.lower(text), ","), lambda x: jvm_trim(x)), lambda x: x != "")
    last = F.get(items, F.size(items) - 1)
    return F.when(last == COUNTRY, F.get(items, F.size(items) - 2)).otherwise(last)


def add_us_state(df: DataFrame, location: str = "location") -> DataFrame:
    """Add ``us_state``, the postal code of the state a location names; NULL for other places.

    The lookup table has two rows per state, so it goes to every task.
    """
    names = [(name.lower(), code) for code, full in US_STATES.items() for name in (code, full)]
    lookup = df.sparkSession.createDataFrame(names, "__name string, us_state string")
    return (df.withColumn("__region", region_name(location))
              .join(F.broadcast(lookup), F.col("__region") == F.col("__name"), "left")
              .drop("__region", "__name"))


def location_states(postings: DataFrame) -> DataFrame:
    """location, us_state and postings: one row per distinct location."""
    counts = postings.groupBy("location").agg(F.count(F.lit(1)).alias("postings"))
    return add_us_state(counts).select("location", "us_state", "postings")
