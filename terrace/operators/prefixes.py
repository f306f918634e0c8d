"""Match keys to their prefixes using an equi-join."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PrefixIndex:
    """The distinct lengths and last characters of a set of prefixes.

    Joining on `startswith` compares every key with every prefix. These two short lists, bounded
    by the longest prefix and by the alphabet, determine a key's candidate prefixes instead.
    """

    lengths: list[int]
    endings: list[str]

    @classmethod
    def of(cls, prefixes: DataFrame, column: str) -> Self:
        lengths, endings = prefixes.agg(
            F.collect_set(F.length(column)), F.collect_set(F.substring(column, -1, 1))
        ).first()
        return cls(sorted(lengths), sorted(endings))

    def stem(self, key: Column) -> Column:
        """Truncate `key` to the part that a prefix could match.

        Keys with the same stem can be aggregated before a join.
        """
        char_class = "".join(
            rf"\x{{{ord(ending):x}}}" for ending in self.endings if ending
        )
        if not char_class:
            return F.left(key, F.lit(0))
        return F.regexp_extract(
            F.left(key, F.lit(self.lengths[-1])), rf"(?s)\A.*[{char_class}]", 0
        )

    def candidates(self, key: Column) -> Column:
        """Return an array of the key's prefixes that could be in the indexed set."""
        lengths = F.filter(
            F.lit(self.lengths).cast("array<int>"), lambda n: n <= F.length(key)
        )
        prefixes = F.transform(lengths, lambda length: F.left(key, length))
        return F.filter(
            prefixes, lambda prefix: F.substring(prefix, -1, 1).isin(self.endings)
        )
