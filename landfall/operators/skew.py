"""Finding the few keys that hold very many rows, and salting them in a join.

Adaptive execution splits a partition only once it is large in bytes, which a pile of near-identical rows may never be.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from landfall.functions.codes import is_one_of
from landfall.operators.grouping import SALT_BUCKETS

ROWS_PER_SALT = 10_000

# Any key beyond this many of the heaviest holds less than that fraction of the rows, and so fits an ordinary task.
_MAX_HOT_KEYS = 10_000


def get_row_count_and_hot_keys(
    rows: DataFrame, key: str
) -> tuple[int, list[int | str]]:
    """The number of rows, and the values of a key without nulls that very many of them share.

    Takes one scan with a sketch of fixed size, which may overlook a value that has under a thousandth of the rows.
    So the values may steer a plan, but no result may depend on them.
    """
    row_count, heaviest = rows.selectExpr(
        "count(*)", f"approx_top_k({key}, {_MAX_HOT_KEYS}, {_MAX_HOT_KEYS})"
    ).first()
    return row_count, [value for value, size in heaviest if size > ROWS_PER_SALT]


@dataclass(frozen=True)
class HotKeys:
    """For each number of parts, a power of two, the hashes of the keys whose rows are to be split into so many."""

    salts: dict[int, list[int]]

    @classmethod
    def find(
        cls,
        stored: DataFrame,
        keys: Sequence[str],
        size: str,
        largest: float = math.inf,
        rows_per_salt: int | None = None,
    ) -> "HotKeys":
        """Pick the heaviest keys from a stored table that tells the ``size`` of each.

        If the ``largest`` size was measured while the table was written, and is not hot, no job is needed.
        """
        salts = defaultdict(list)
        limit = rows_per_salt or ROWS_PER_SALT
        if largest > limit:
            heavy = stored.where(f"{size} > {limit}").selectExpr(
                f"xxhash64({', '.join(keys)})", f"{size} AS size"
            )
            for key, rows in (
                heavy.distinct().orderBy("size", ascending=False).take(_MAX_HOT_KEYS)
            ):
                salts[
                    min(SALT_BUCKETS, 2 ** math.ceil(math.log2(rows / limit)))
                ].append(key)
        return cls(dict(salts))

    def parts(self, keys: Sequence[str]) -> str:
        """An expression for the number of parts of a row's key: 1 unless it is hot."""
        key = f"xxhash64({', '.join(keys)})"
        cases = " ".join(
            f"WHEN {is_one_of(key, hashes)} THEN {parts}"
            for parts, hashes in self.salts.items()
        )
        return f"CASE {cases} ELSE 1 END" if cases else "1"

    def join(
        self,
        many: DataFrame,
        few: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """An inner or left join in which a hot key's ``many`` rows are split and its ``few`` copied to each part."""
        if not self.salts:
            return many.join(few, list(keys), how)
        split = many.selectExpr(
            "*", f"int(pmod(xxhash64({spread_by}), {self.parts(keys)})) AS _salt"
        )
        copied = few.selectExpr(
            "*", f"explode(sequence(0, {self.parts(keys)} - 1)) AS _salt"
        )
        return split.join(copied, [*keys, "_salt"], how).drop("_salt")
