"""Column expressions that derive class names and attack flags from raw labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.sql import quoted

NORMAL = "normal"
UNKNOWN = "unknown"


def parse_class_name(label_col: str = "label") -> Column:
    """Strip leading and trailing dots from the label, returning null if the result is empty."""
    return F.expr(f"nullif(btrim({quoted(label_col)}, '.'), '')")


def has_class(label_col: str = "label") -> Column:
    """Return whether the label contains a character other than a dot.

    This is cheaper than a null check on :func:`parse_class_name`.
    """
    return F.expr(f"trim(leading '.' from {quoted(label_col)}) != ''")


def is_attack(class_col: str = "class_name") -> Column:
    """Return true for every class except ``normal``, or null if the class is null."""
    return F.expr(f"{quoted(class_col)} != '{NORMAL}'")


def class_partition_key(class_name: Column) -> Column:
    """Build a short ASCII partition directory name for a class.

    Class names may be long, contain slashes or accents, or differ only in case, none of which is
    portable across file systems. The digest keeps them distinct; the prefix is for readability.
    """
    prefix = F.substring(F.regexp_replace(class_name, "[^A-Za-z0-9]+", "_"), 1, 40)
    return F.concat(prefix, F.lit("-"), F.md5(class_name))
