"""Random draws that depend only on a row's key and a seed.

Unlike ``rand`` and ``randomSplit`` they do not change with the partitioning, so a task that is
run again after the loss of an executor draws the same rows, and so does next month's job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.sql import quoted

SEED = 42


def _seeded_md5_sql(key: str, seed: int) -> str:
    return f"md5(concat(cast({quoted(key)} as string), ':{seed:d}'))"


def digest(key: str, seed: int = SEED) -> Column:
    """The hex MD5 of ``<key>:<seed>``, which any other tool can reproduce."""
    return F.expr(_seeded_md5_sql(key, seed))


def digest_word(key: str, word: int = 0, seed: int = SEED) -> Column:
    """One of the digest's four groups of eight hex digits, as an unsigned number."""
    return F.expr(
        f"bigint(conv(substr({_seeded_md5_sql(key, seed)}, {8 * word + 1}, 8), 16, 10))"
    )


def uniform(key: str, purpose: str, seed: int = SEED) -> Column:
    """A number in [0, 1). Draws for different purposes are independent of each other."""
    bits = F.xxhash64(F.lit(f"{purpose}:{seed}"), F.col(quoted(key)))
    return F.shiftrightunsigned(bits, 11) / float(1 << 53)
