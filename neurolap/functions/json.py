"""JSON text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object (an empty object included); never NULL."""
    return F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))
