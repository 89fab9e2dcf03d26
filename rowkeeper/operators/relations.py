"""What data says about a schema that declares nothing: the keys of tables, and the references between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeeper.session import cut_lineage, smaller_tasks

#: Longer texts are compared by a digest.
LONG_TEXT = 64
#: Cells whose values are dealt to one partition, on average.
CELLS_A_PARTITION = 1_000_000


#: Sets of columns are tried on so many rows first, then on one in so many of their values: most that are no key are refuted there.
FEW, SLICES = 3_000, 64
#: Values held by different rows, and pairs of such rows, that are looked at to refute sets of columns.
REFUTING, PAIRS = 200, 10_000


def _digest(df: DataFrame, columns: list[str]) -> Column:
    """A hash of ``columns`` in which nulls count."""
    plain = [F.to_json(F.struct(c)) if isinstance(df.schema[c].dataType, (T.ArrayType, T.StructType)) else F.col(c) for c in columns]
    return F.xxhash64(*plain, *[F.col(c).isNull() for c in columns if df.schema[c].nullable])


def _agreed(groups: GroupedData, every: list[str]) -> list[set[str]]:
    """Sets of columns in which two different rows of a group agree."""
    row = F.struct(*every)
    same = F.array_compact(F.array(*[F.when(F.col(f"_low.`{c}`").eqNullSafe(F.col(f"_high.`{c}`")), F.lit(c)) for c in every]))
    pairs = groups.agg(F.min(row).alias("_low"), F.max(row).alias("_high")).where("NOT _low <=> _high")
    return [set(a) for a in {frozenset(r[0]) for r in pairs.select(same).limit(PAIRS).collect()}]


def _quick_agreements(df: DataFrame, column_sets: list[frozenset[str]], every: list[str], slices: int) -> list[set[str]]:
    """Sets of columns in which two different rows agree, found in one reading for all ``column_sets``.

    Only one in ``slices`` of the values of each set is looked at, so none
    found doesn't mean that there are none.
    """
    values = [F.struct(F.lit(i).alias("_set"), _digest(df, sorted(c)).alias("_value")) for i, c in enumerate(column_sets)]
    rows = df.select(*every, F.inline(F.array(*values))).where(F.pmod("_value", F.lit(slices)) == 0)
    # rows of one hash may still differ in the set
    return [a for a in _agreed(rows.groupBy("_set", "_value"), every) if any(c <= a for c in column_sets)]


def _agreements(df: DataFrame, columns: list[str], every: list[str]) -> list[set[str]]:
    """Empty if ``columns`` tell all different rows apart, else sets of columns in which two different rows agree.

    Only hashes of the rows are shuffled. The rows of some values that
    different rows seem to hold are then compared themselves.
    """
    hashed = df.select(_digest(df, columns).alias("_value"), _digest(df, every).alias("_row"))
    held = hashed.groupBy("_value").agg(F.min("_row").alias("_low"), F.max("_row").alias("_high")).where("_low != _high")
    values = [r[0] for r in held.select("_value").limit(REFUTING).collect()]
    if not values:
        return []
    # different values with one hash: too rare to be worth more than comparing all rows
    return _agreed(df.where(_digest(df, columns).isin(values)).groupBy(*columns), every) or _agreed(df.groupBy(*columns), every)


def _unrefuted(column_sets: list[frozenset[str]], agreements: list[set[str]], full: list[str]) -> list[frozenset[str]]:
    """The smallest sets that hold one of ``column_sets`` and don't lie within any of ``agreements``."""
    for same in agreements:
        kept = [c for c in column_sets if not c <= same]
        larger = {c | {x} for c in column_sets if c <= same for x in full if x not in same}
        column_sets = kept + [c for c in larger if not any(k <= c for k in kept)]
    return column_sets


def minimal_keys(df: DataFrame) -> list[list[str]]:
    """Every smallest set of columns without nulls that tells all different rows of ``df`` apart.

    A set that is no key is refuted by two different rows that agree in it,
    and so are all sets within the columns in which these two agree. The
    smallest sets not refuted yet are tried together, first on a few rows,
    then on a part of the values of all rows. Only sets that pass are tried
    one by one on the whole table. A table of one different row is told apart
    by any column. Map columns are left out.
    """
    columns = [c for c in df.columns if not isinstance(df.schema[c].dataType, T.MapType)]
    if not columns:
        return []
    rows, *nulls = df.select(F.count(F.lit(1)), *[F.count_if(F.col(c).isNull()) for c in columns]).first()
    if not rows:
        return []
    full = [c for c, n in zip(columns, nulls) if not n]
    left = [frozenset([c]) for c in full]
    few = df.select(*columns).limit(FEW)
    while left and (found := _quick_agreements(few, left, columns, 1)):
        left = _unrefuted(left, found, full)
    keys: list[frozenset[str]] = []
    passed: list[frozenset[str]] = []
    while untried := [c for c in left if c not in keys]:
        new = [c for c in untried if c not in passed]
        found = _quick_agreements(df, new, columns, SLICES) if new else _agreements(df, sorted(untried[0]), columns)
        if not found:
            passed += new
            keys += [] if new else untried[:1]
        left = _unrefuted(left, found, full)
    return sorted(([c for c in full if c in k] for k in keys), key=lambda k: (len(k), [full.index(c) for c in k]))


def column_references(tables: dict[str, DataFrame], most_orphans: float = 0.05) -> DataFrame:
    """Which text and whole-number columns hold hardly any value that a column of another table lacks.

    Every value is sent once to where all columns holding it meet, with its
    number of rows in each. Values held by the same columns are added up
    there, so that columns are compared over these few sets of columns, not
    over their values. The more cells the tables have, the more partitions
    their values are dealt over, so that a task's memory stays bounded. Returns ``table_name``, ``column_name``,
    ``ref_table``, ``ref_column``, ``filled_rows`` (values that aren't null),
    ``orphan_rows`` (those the other column lacks; at most the share
    ``most_orphans``), ``orphan_share`` and ``ref_is_unique``. Text is
    compared exactly with text, whole numbers by value.
    """
    names, values, sizes = [], [], []
    for table, df in tables.items():
        cells = []
        for field in df.schema:
            c = F.col(f"`{field.name}`")
            if isinstance(field.dataType, T.StringType):
                value = F.when(F.length(c) > LONG_TEXT, F.concat(F.lit("digest "), F.sha2(c, 256))).otherwise(F.concat(F.lit("text "), c))
            elif isinstance(field.dataType, (T.LongType, T.IntegerType)):
                value = F.concat(F.lit("number "), c.cast("string"))
            else:
                continue
            cells.append(F.struct(F.lit(len(names)).alias("column"), value.alias("value")))
            names.append((table, field.name))
        if cells:
            sizes.append(df.agg((F.count(F.lit(1)) * len(cells)).alias("cells")))
            values.append(df.select(F.inline(F.array(*cells))).where("value IS NOT NULL").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    spark = next(iter(tables.values())).sparkSession
    cells = spark.createDataFrame([], "column int, value string, n bigint")
    for v in values:
        cells = cells.unionByName(v)
    # as many entries as there are columns, at most
    held = cells.groupBy("value").agg(F.array_sort(F.collect_list(F.struct("column", "n"))).alias("by"))
    sets = held.select(F.col("by.column").alias("columns"), F.inline("by")).groupBy("columns", "column") \
        .agg(F.sum("n").alias("rows"), F.max("n").alias("most"))
    size = reduce(DataFrame.unionByName, sizes).agg(F.sum("cells")).first()[0] if sizes else 0
    with smaller_tasks(spark, size // CELLS_A_PARTITION):
        sets = cut_lineage(sets.select("columns", "column", "rows", "most"))
    per_column = sets.groupBy("column").agg(F.sum("rows").alias("filled_rows"), (F.max("most") == 1).alias("is_unique"))
    shared = sets.select("column", "rows", F.explode("columns").alias("other")).groupBy("column", "other").agg(F.sum("rows").alias("shared"))
    of = F.broadcast(spark.createDataFrame([(i, *n) for i, n in enumerate(names)], "id int, table string, name string"))
    a, b, unique = of.toDF("column", "table_name", "column_name"), of.toDF("other", "ref_table", "ref_column"), \
        per_column.select(F.col("column").alias("other"), F.col("is_unique").alias("ref_is_unique"))
    orphans = F.col("filled_rows") - F.col("shared")
    return shared.join(per_column.drop("is_unique"), "column").join(unique, "other").join(a, "column").join(b, "other") \
        .where((F.col("table_name") != F.col("ref_table")) & (orphans <= most_orphans * F.col("filled_rows"))) \
        .select("table_name", "column_name", "ref_table", "ref_column", "filled_rows", orphans.alias("orphan_rows"),
                (orphans / F.col("filled_rows")).alias("orphan_share"), "ref_is_unique")
