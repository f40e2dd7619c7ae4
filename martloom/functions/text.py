"""Text cleaning and record hashing."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    md5,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
)
from pyspark.sql.types import BooleanType

WORD_DELIMITERS = " -."


def _capitalize(word: Column) -> Column:
    return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))


def capitalize_words(text: Column, delimiters: str = WORD_DELIMITERS) -> Column:
    """Upper-case the first character and each one after a delimiter; lower-case the rest.

    Spark's ``initcap`` only splits on spaces, which would turn ANNE-MARIE into Anne-marie.
    """
    words = split(text, f"(?<=[{re.escape(delimiters)}])")
    has_delimiter = reduce(or_, (text.contains(delimiter) for delimiter in delimiters))
    return when(has_delimiter, array_join(transform(words, _capitalize), "")).otherwise(
        _capitalize(text)
    )


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Concatenate first and last name with a space. Return null if either is null."""
    return concat(first, lit(" "), last)


def standardize(
    df: DataFrame, rules: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply each cleaning rule to its named column."""
    return df.withColumns({name: rule(col(name)) for name, rule in rules.items()})


def hash_attributes(df: DataFrame, attributes: Sequence[str]) -> Column:
    """Return the MD5 of the ``|``-delimited attributes, with booleans as Y or N and nulls as empty strings.

    Null hashes like an empty string, and a null boolean like false, so change detection ignores those differences.
    """
    boolean_columns = {
        field.name for field in df.schema if field.dataType == BooleanType()
    }
    parts = [
        expr(
            f"if(`{name}`, 'Y', 'N')"
            if name in boolean_columns
            else f"coalesce(cast(`{name}` as string), '')"
        )
        for name in attributes
    ]
    return md5(concat_ws("|", *parts))
