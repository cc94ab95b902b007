"""Parsing of day-first match dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from goalcast.functions.numbers import as_column

DATE_FORMAT = "dd/MM/yyyy"
_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)([0-9]{2}){1,2}\z"


def parse_match_date(text: Column | str) -> Column:
    """Strictly parse a dd/MM/yyyy or dd/MM/yy (read as 20yy) date. Return null for anything else."""
    text = as_column(text)
    year = F.lpad(F.substring(text, 7, 4), 4, "20")
    iso_date = F.concat_ws("-", year, F.substring(text, 4, 2), F.substring(text, 1, 2))
    return F.when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))
