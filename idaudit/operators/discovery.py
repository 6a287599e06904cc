"""What the values of tables tell about their columns, whatever the columns are called.

All columns are stacked into rows of one long table, so that one shuffle
serves every column, and values are counted before they move.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idaudit.functions.ids import ID_TYPES_OF_TOKENS
from idaudit.operators.profile.base import STRING, columns_of, long_form, q
from idaudit.operators.profile.table import text_value
from idaudit.operators.skew import split_hot_join

# Rows of one task where each row takes part in every set of attributes.
TASK_ROWS = 1 << 14
# Pairs of values that one task counts.
TASK_CELLS = 1 << 19


def dependencies(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """How far each column determines each other one: ``determinant, dependent, records, distinct_values, violations``.

    ``violations`` is the smallest number of rows to remove so that every
    value of the determinant has one dependent value.  Rows without a
    determinant are left out; a null dependent is a value of its own.

    Each pair of columns is counted once for both directions, and each column
    alone.  Pairs of values that occur once are dropped then: a value keeps at
    least one row with any dependent column, so only repeated ones can add to it.

    A row takes part in every pair, so the work is dealt to tasks by the number
    of pairs of values, and more rows make more tasks.
    """
    if len(names) < 2:
        return df.sparkSession.createDataFrame([], "determinant string, dependent string, records bigint, "
                                                   "distinct_values bigint, violations bigint")
    texts = [F.col(f"v{i}") for i in range(len(names))]
    cells = [F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"), texts[i].alias("x"), (texts[j] if i < j else F.lit(None)).alias("y"))
             for i in range(len(names)) for j in range(i, len(names))]
    tasks = df.count() * len(cells) // TASK_CELLS + 1
    # Neighbouring rows often share values, so a part is a stretch of rows.
    stretch = TASK_CELLS // (4 * len(cells)) + 1
    rows = (df.select(*[text_value(df, c).alias(f"v{i}") for i, c in enumerate(names)],
                      F.floor(F.monotonically_increasing_id() / stretch).alias("part"))
            .repartition(tasks, "part"))
    # Cells are counted in parts first, so that a frequent one is a few rows when it comes together.
    counted = (rows.select("part", F.explode(F.array(*cells)).alias("c")).select("part", "c.*")
               .filter("x is not null or y is not null")
               .groupBy("part", "a", "b", "x", "y").agg(F.count(F.lit(1)).alias("n"))
               .repartition(tasks, "a", "b", "x", "y").groupBy("a", "b", "x", "y").agg(F.sum("n").alias("n"))
               .filter("n > 1 or a = b"))
    most = (counted.select("n", F.explode(F.array(
        F.struct(F.col("a").alias("determinant"), F.col("b").alias("dependent"), F.col("x").alias("value")),
        F.struct(F.col("b").alias("determinant"), F.col("a").alias("dependent"), F.col("y").alias("value")))).alias("d"))
        .select("d.*", "n").filter("value is not null")
        .groupBy("determinant", "dependent", "value").agg(F.max("n").alias("most"))
        .groupBy("determinant", "dependent").agg(F.sum("most").alias("rows"), F.count(F.lit(1)).alias("values")))
    # One row per column; its own entry has all its rows and values.
    found = most.groupBy("determinant").agg(F.map_from_entries(F.collect_list(
        F.struct("dependent", F.struct("rows", "values")))).alias("by"))
    own, other = F.col("by")[F.col("determinant")], F.col("by")[F.col("dependent")]
    name = F.array(*[F.lit(c) for c in names])
    return (found.withColumn("dependent", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1)))).filter("determinant <> dependent")
            .select(name[F.col("determinant")].alias("determinant"), name[F.col("dependent")].alias("dependent"),
                    own["rows"].alias("records"), own["values"].alias("distinct_values"),
                    (own["rows"] - own["values"] - F.coalesce(other["rows"] - other["values"], F.lit(0))).alias("violations")))


def inclusions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How much of each text column's values each text column of another table holds.

    Returns ``table_name, column_name, other_table, other_column,
    distinct_values, common_values, inclusion`` for pairs with a common value.
    Values compare exactly; nulls and blank values don't count.

    Each value is reduced to the list of columns that hold it.  Few different
    lists occur, and only those are spread out into pairs of columns.
    """
    places = [(t, c) for t, df in tables.items() for c in columns_of(df, STRING)]
    stacked = None
    for name, df in tables.items():
        at = {c: places.index((name, c)) for c in columns_of(df, STRING)}
        if at:
            part = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("place"), q(c).alias("value"))
                                                 for c, i in at.items()])).alias("v")).select("v.*")
            stacked = part if stacked is None else stacked.unionByName(part)
    if stacked is None:
        raise ValueError("no table has a text column")
    holders = (stacked.filter(F.col("value").rlike(r"\S")).groupBy("value")
               .agg(F.array_sort(F.collect_set("place")).alias("places"))
               .groupBy("places").agg(F.count(F.lit(1)).alias("values")))
    common = (holders.select("places", "values", F.explode("places").alias("one"))
              .select("one", "values", F.explode("places").alias("other"))
              .groupBy("one", "other").agg(F.sum("values").alias("common_values")))
    table = F.array(*[F.lit(t) for t, _ in places])
    column = F.array(*[F.lit(c) for _, c in places])
    # A column has all its values in common with itself.
    sizes = common.filter("one = other").select("one", F.col("common_values").alias("distinct_values"))
    return (common.join(sizes, "one")
            .select(table[F.col("one")].alias("table_name"), column[F.col("one")].alias("column_name"),
                    table[F.col("other")].alias("other_table"), column[F.col("other")].alias("other_column"),
                    "distinct_values", "common_values", (F.col("common_values") / F.col("distinct_values")).alias("inclusion"))
            .filter("table_name <> other_table"))


def id_tokens_by_column(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Columns whose values contain national IDs: ``column_name, id_type, records, distinct_ids``.

    A token is a longest run of ASCII letters and digits, and an ID if all of
    it fits a type; case doesn't matter.  ``records`` counts the rows whose
    value holds an ID of the type.
    """
    # Every ID has five digits in a row, which most texts don't.
    texts = long_form(df, names, q).filter(F.col("value").rlike("[0-9]{5}"))
    tokens = F.array_distinct(F.transform(F.regexp_extract_all("value", F.lit("[A-Za-z0-9]+"), 0), F.upper))

    def type_of(token):
        return F.coalesce(*[F.when(token.rlike(rf"\A(?:{pattern})\z"), F.lit(t)) for t, pattern in ID_TYPES_OF_TOKENS.items()])

    found = (texts.select("column", F.transform(tokens, lambda x: F.struct(type_of(x).alias("id_type"), x.alias("id"))).alias("ids"))
             .select("column", F.filter("ids", lambda x: x["id_type"].isNotNull()).alias("ids")))
    # A row counts with its first ID of each type.
    marked = F.transform("ids", lambda x, i: F.struct(
        x["id_type"].alias("id_type"), x["id"].alias("id"),
        (F.array_position(F.col("ids")["id_type"], x["id_type"]) == i + 1).cast("long").alias("first")))
    return (found.select("column", F.explode(marked).alias("f")).select("column", "f.*")
            .groupBy("column", "id_type", "id").agg(F.sum("first").alias("records"))
            .groupBy(F.col("column").alias("column_name"), "id_type")
            .agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("distinct_ids")))


def reidentification(df: DataFrame, person: str, attributes: Sequence[str]) -> DataFrame:
    """How many people each set of attributes singles out: ``attributes, size, groups, singled_out, smallest_group``.

    Rows that agree in all attributes of a set are a group, and its people
    are the different values of ``person``.  Case and extra white space don't
    matter, and null equals ''.  Rows without a person are left out.

    Somebody whose rows all agree is in one group of every set, so such people
    are counted per combination of attributes before they are spread over the
    sets.  Only the others have to be told apart within each set.

    A row takes part in every set, so the work is dealt to tasks of a fixed
    number of rows, and more rows make more tasks.
    """
    tasks = df.count() // TASK_ROWS + 1
    plain = [F.lower(F.trim(F.regexp_replace(F.coalesce(q(a).cast("string"), F.lit("")), r"\s+", " "))).alias(f"a{i}")
             for i, a in enumerate(attributes)]
    keys = [f"a{i}" for i in range(len(attributes))]
    rows = df.filter(q(person).isNotNull()).select(q(person).alias("person"), *plain).distinct()
    people = rows.groupBy("person").agg(F.count(F.lit(1)).alias("rows"), F.min(F.struct(*keys)).alias("only"))
    constant = people.filter("rows = 1").select("only.*").groupBy(*keys).agg(F.count(F.lit(1)).alias("people"))
    varied = split_hot_join(rows, people.filter("rows > 1").select("person", "rows"), ["person"], "rows", "left_semi")

    def spread(table: DataFrame, *others: str) -> DataFrame:
        # Attributes outside a set are null in its groups, and no value is.
        return (table.withColumn("set", F.explode(F.sequence(F.lit(1), F.lit((1 << len(keys)) - 1))))
                .select(*[F.when(F.col("set").bitwiseAND(1 << i) != 0, F.col(k)).alias(k) for i, k in enumerate(keys)], *others))

    # Groups are counted in parts first, so that a large one is a few rows when it comes together.
    parts = F.lit(4 * tasks)
    in_parts = (spread(constant.withColumn("part", F.pmod(F.xxhash64(*keys), parts)).repartition(tasks, "part"), "part", "people")
                .groupBy("part", *keys).agg(F.sum("people").alias("people")))
    told_apart = (spread(varied.withColumn("part", F.pmod(F.xxhash64("person"), parts)), "part", "person")
                  .repartition(tasks, "part", *keys).distinct()
                  .groupBy("part", *keys).agg(F.count(F.lit(1)).alias("people")))
    groups = in_parts.unionByName(told_apart).repartition(tasks, *keys).groupBy(*keys).agg(F.sum("people").alias("people"))
    chosen = [F.when(F.col(k).isNotNull(), F.lit(a)) for k, a in zip(keys, attributes)]
    return (groups.groupBy(F.concat_ws(", ", *chosen).alias("attributes"),
                           F.size(F.array_compact(F.array(*chosen))).alias("size"))
            .agg(F.count(F.lit(1)).alias("groups"), F.count_if(F.col("people") == 1).alias("singled_out"),
                 F.min("people").alias("smallest_group")))
