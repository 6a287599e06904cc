"""Entity sets as bit masks.

In a set of entities (or files), bit ``i`` stands for the ``i``-th name in
ascending order.  A mask is a BIGINT for up to ``WORD_BITS`` names, and a
struct of several BIGINTs for more.  Both can be grouped and joined.  Labels,
sizes and sub-combinations are plain SQL expressions over them, so no
per-combination scan and no cross join is ever needed: a table of one row per
occurring mask carries all overlap statistics.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names told apart by one BIGINT.
WORD_BITS = 62
# Combinations are dealt to tasks by which of the first names they hold.
DEALT_BY_NAMES = 10


def check_names(names: Sequence[str]) -> list[str]:
    names = list(names)
    if len(set(names)) != len(names):
        raise ValueError(f"names must be distinct: {names}")
    return names


def check_one_word(names: Sequence[str]) -> list[str]:
    """For jobs that keep several lists of names in one BIGINT column."""
    if len(names) > WORD_BITS:
        raise ValueError(f"{len(names)} names don't fit the {WORD_BITS} bits of one word")
    return check_names(names)


def _word_count(n: int) -> int:
    return max(1, -(-n // WORD_BITS))


def _words(mask: str | Column, n: int) -> list[Column]:
    mask = F.col(mask) if isinstance(mask, str) else mask
    return [mask] if n <= WORD_BITS else [mask[f"w{k}"] for k in range(_word_count(n))]


def _as_mask(words: Sequence[Column]) -> Column:
    return words[0] if len(words) == 1 else F.struct(*[w.alias(f"w{k}") for k, w in enumerate(words)])


def mask_of(places: Iterable[int], n: int) -> Column:
    """The mask of the names at ``places``, out of ``n``."""
    value = sum(1 << i // WORD_BITS * 64 + i % WORD_BITS for i in set(places))
    return _as_mask([F.lit(value >> 64 * k & (1 << WORD_BITS) - 1).cast("bigint") for k in range(_word_count(n))])


def _bit_maps(names: Sequence[str]) -> list[Column]:
    """Per word of a mask, the bit of each name (0 for names of other words)."""
    return [F.create_map(*[x for i, name in enumerate(names) for x in (
        F.lit(name), F.lit(1 << i % WORD_BITS if i // WORD_BITS == k else 0).cast("bigint"))])
        for k in range(_word_count(len(names)))]


def bit_of(name_col, names: Sequence[str]) -> Column:
    """The mask of one name (null, or a mask of nulls, when it is unknown)."""
    c = F.col(name_col) if isinstance(name_col, str) else name_col
    return _as_mask([bits[c] for bits in _bit_maps(names)])


def mask_union(mask: str | Column, n: int) -> Column:
    """Aggregate: the names of all masks of a group."""
    return _as_mask([F.bit_or(w) for w in _words(mask, n)])


def mask_of_array(name_list: Column, names: Sequence[str]) -> Column:
    """The mask of an array of names."""
    return _as_mask([F.aggregate(F.transform(name_list, lambda x: bits[x]), F.lit(0).cast("bigint"),
                                 lambda found, bit: found.bitwiseOR(bit)) for bits in _bit_maps(names)])


def mask_common(one: str | Column, other: str | Column, n: int) -> Column:
    """The names that two masks share."""
    return _as_mask([a.bitwiseAND(b) for a, b in zip(_words(one, n), _words(other, n))])


def mask_label(mask_col, names: Sequence[str], sep: str = ", ") -> Column:
    """Names of the set bits, ascending by bit, joined by ``sep``.

    One ``when`` per bit inside ``concat_ws`` (which skips nulls), so the
    label is computed inside generated code.
    """
    words = _words(mask_col, len(names))
    return F.concat_ws(sep, *[F.when(F.shiftright(words[i // WORD_BITS], i % WORD_BITS).bitwiseAND(F.lit(1)) == 1, F.lit(name))
                              for i, name in enumerate(names)])


def mask_size(mask_col: str | Column, n: int = WORD_BITS) -> Column:
    """How many of ``n`` names a mask holds."""
    first, *others = [F.bit_count(w) for w in _words(mask_col, n)]
    return sum(others, first).cast("int")


def _size_sql(n: int) -> str:
    return "bit_count(m)" if n <= WORD_BITS else " + ".join(f"bit_count(m.w{k})" for k in range(_word_count(n)))


def _grown_sql(start: str, places: str, n: int, max_size: int | None) -> str:
    """SQL for ``start`` with every choice of ``places`` added, of at most ``max_size`` names.

    Each place is added to every mask found so far that still has room, so
    none is made only to be filtered away.
    """
    if n <= WORD_BITS:
        grown = "m | shiftleft(1L, i)"
    else:
        grown = "named_struct(" + ", ".join(
            f"'w{k}', m.w{k} | if(i div {WORD_BITS} = {k}, shiftleft(1L, i % {WORD_BITS}), 0L)" for k in range(_word_count(n))) + ")"
    return (f"aggregate({places}, array({start}), (found, i) -> concat(found, transform("
            f"filter(found, m -> {_size_sql(n)} < {n if max_size is None else max_size}), m -> {grown})))")


def _start_sql(first_word: str, n: int) -> str:
    if n <= WORD_BITS:
        return first_word
    return f"named_struct('w0', {first_word}, " + ", ".join(f"'w{k}', 0L" for k in range(1, _word_count(n))) + ")"


def submasks_sql(mask_sql: str, n: int, max_size: int | None = None) -> str:
    """SQL for the array of all non-empty sub-masks of a mask over ``n`` names, of at most ``max_size`` names."""
    word = mask_sql if n <= WORD_BITS else f"array({', '.join(f'{mask_sql}.w{k}' for k in range(_word_count(n)))})[i div {WORD_BITS}]"
    places = f"filter(sequence(0, {n - 1}), i -> (shiftright({word}, i % {WORD_BITS}) & 1) = 1)"
    return f"filter({_grown_sql(_start_sql('0L', n), places, n, max_size)}, m -> {_size_sql(n)} > 0)"


def explode_submasks(df: DataFrame, mask_col: str, n: int, out_col: str = "combo_mask",
                     max_size: int | None = None) -> DataFrame:
    """One row per (row, non-empty sub-mask of its mask of at most ``max_size`` names)."""
    return df.withColumn(out_col, F.explode(F.expr(submasks_sql(f"`{mask_col}`", n, max_size))))


def combinations_frame(spark: SparkSession, names: Sequence[str], min_size: int = 1,
                       max_size: int | None = None, mask_col: str = "combo_mask") -> DataFrame:
    """Every combination of ``min_size``..``max_size`` names as a DataFrame.

    Columns: ``combo_mask``, ``size``, ``label`` (names ascending joined by
    ', ').  The number of rows follows ``max_size``: 4,950 pairs of 100 names,
    but 2^n - 1 rows without a limit, which more than ``WORD_BITS`` names must
    therefore have.
    """
    names = check_names(names)
    n = len(names)
    if max_size is None and n > WORD_BITS:
        raise ValueError(f"all combinations of {n} names are too many to list: set max_size")
    dealt = min(n, DEALT_BY_NAMES)
    found = spark.range(1 << dealt).filter(F.bit_count("id") <= (n if max_size is None else max_size))
    if n > dealt:
        found = found.select(F.explode(F.expr(_grown_sql(_start_sql("id", n), f"sequence({dealt}, {n - 1})", n, max_size))).alias(mask_col))
    else:
        found = found.withColumnRenamed("id", mask_col)
    return (found.withColumn("size", mask_size(mask_col, n))
            .filter(F.col("size") >= max(min_size, 1))
            .withColumn("label", mask_label(mask_col, names)))
