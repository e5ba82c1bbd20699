"""Parsing of stored responses from the elevation service."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ELEVATION_FIELD_PATTERN = r'"srtm3":([^,]*+),'
_DECIMAL_PATTERN = r"\A *([+-]?[0-9]+(?:\.[0-9]+)?) *\z"


def parse_elevation(body: Column | str) -> Column:
    """Extract the number between the first ``"srtm3":`` and the next comma, or return null if there is none.

    Responses are not parsed as JSON, because usable ones may be truncated or wrapped in markup.
    """
    value = F.regexp_extract(body, _ELEVATION_FIELD_PATTERN, 1)
    return F.regexp_extract(value, _DECIMAL_PATTERN, 1).try_cast("double")
