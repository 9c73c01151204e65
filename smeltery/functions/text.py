"""Normalization and strict parsing of source text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only number and date formats accepted from sources. Spark's own casts also accept
# padding, exponents and partial dates, which would let malformed fields through.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_PATTERN_BY_TYPE = {
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    "date": DATE_PATTERN,
}


def parse_as(text: Column, data_type: str) -> Column:
    """Parse `text` as a string, bigint, double or date, returning null if it is malformed."""
    if data_type == "string":
        return text
    return F.when(text.rlike(_PATTERN_BY_TYPE[data_type]), text.try_cast(data_type))


def narrowest_type(text: Column) -> Column:
    """Infer the type name of `text`, trying integer, double, date and string in that order."""
    return (
        F.when(text.rlike(INTEGER_PATTERN), "integer")
        .when(text.rlike(NUMBER_PATTERN), "double")
        .when(parse_as(text, "date").isNotNull(), "date")
        .otherwise("string")
    )


def widest_type(type_name: Column) -> Column:
    """Aggregate `narrowest_type` results to their common supertype, or null if there are none."""
    return (
        F.when(F.bool_and(type_name == "integer"), "integer")
        .when(F.bool_and(type_name.isin("integer", "double")), "double")
        .when(F.bool_and(type_name == "date"), "date")
        .when(F.count(type_name) > 0, "string")
    )


def title_case(text: Column | str) -> Column:
    """Trim spaces and capitalize each space-separated word, so that `SMB` becomes `Smb`."""
    return F.initcap(F.trim(text))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email for comparison, returning null if it has no `@`."""
    address = F.lower(F.trim(email))
    return F.when(address.contains("@"), address)


def sql_literal(text: str) -> str:
    """Quote and escape a string for Spark SQL, which would expand `${...}` even within quotes."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
