"""Column expressions for file and directory names."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_replace, sha2, substring, when

NULL_KEY_NAME = "null-key"


def is_hidden(file_name: Column) -> Column:
    """Check whether a name marks a hidden file that should be skipped, such as an incomplete upload."""
    return file_name.startswith(".") | file_name.startswith("_")


def slugify(text: Column, max_length: int = 24) -> Column:
    """Convert text to a short, readable slug of letters, digits and hyphens."""
    return substring(regexp_replace(text, "[^A-Za-z0-9]", "-"), 1, max_length)


def safe_name(key: Column) -> Column:
    """Return a file or directory name unique to the key, even on case-insensitive file systems.

    Short uppercase alphanumeric keys are used as is. Other non-null keys are encoded as a slug plus a hash,
    which prevents path traversal, hidden files and names that exceed the length limit.
    """
    return (
        when(key.isNull(), NULL_KEY_NAME)
        .when(key.rlike(r"\A[A-Z0-9]{1,32}\z"), key)
        .otherwise(concat_ws("-", lit("key"), slugify(key), sha2(key, 224)))
    )
