"""Normalization of column names, test names and person names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks from source headers."""
    return F.col("`" + name.replace("`", "``") + "`")


def normal_header(name: Column) -> Column:
    """Trim whitespace, lowercase and replace each space with an underscore."""
    return F.translate(
        F.lower(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", "")), " ", "_"
    )


def folded_label(name: Column) -> Column:
    """Lowercase, trim and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(name)), " +", " ")


def folded_person(name: Column) -> Column:
    """Lowercase and sort the words of a name so that `Doe, Jo` and `JO DOE` match."""
    words = F.array_remove(F.split(F.lower(name), "[ ,]"), "")
    return F.array_join(F.sort_array(words), " ")
