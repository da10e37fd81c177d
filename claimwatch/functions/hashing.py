"""A hash that any engine can reproduce, for reproducible sampling.

``h(salt, key)`` is the integer value of the first 8 hexadecimal digits of the MD5
digest of the UTF-8 text ``salt:key``, with ``key`` in decimal. ``h('42', 7)`` is
1409445407. Unlike ``rand()``, it does not depend on partitioning or task order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def portable_hash(salt: str, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def is_marked(key: Column, one_in: int = 512, seed: str = "42") -> Column:
    """True for about one key in ``one_in``; a null key is never marked."""
    return F.coalesce(portable_hash(str(seed), key) % F.lit(one_in) == 0, F.lit(False))
