"""Key-value category labels: derive them from figures, attach them back as columns, and audit them.

Labels are joined to movies on the integer movie key. Movies without a key can match nothing; in a left join
they get spread-out keys outside the integer range, so that they do not meet in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.bands import attribute_rules
from reelframe.functions.numeric import mean_double
from reelframe.schema import DERIVED_ATTRIBUTES

JOIN_KEY = "_movie_key"
INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1


def spread_key(key: Column, *others: Column | str) -> Column:
    """``key`` as a bigint, or for a NULL key a number below the integer range, dealt by the ``others``."""
    return F.coalesce(key.cast("bigint"), F.lit(INT_MIN - 1) - F.pmod(F.xxhash64(*others), F.lit(1 << 40)))


def derive_labels(movies: DataFrame, names: list[str] = DERIVED_ATTRIBUTES,
                  keep: list[str] = ("movie_id",)) -> DataFrame:
    """One ``(movie_id, key_name, key_value)`` row per movie and applicable rule, in one scan.

    Movies without a key still yield rows, with a NULL ``movie_id``. ``keep`` lists the movie columns
    carried onto each label row.
    """
    rules = attribute_rules()
    entries = [F.when(rules[n][0], F.struct(F.lit(n).alias("key_name"), rules[n][1].alias("key_value")))
               for n in names]
    return (movies.select(*keep, F.explode(F.array(*entries)).alias("_label"))
            .where(F.col("_label").isNotNull())
            .select(*keep, "_label.key_name", "_label.key_value"))


def labels_named(kv: DataFrame, name: str, column: str | None = None) -> DataFrame:
    """``(_movie_key, <column>)`` for the stored labels of one attribute; keys that no movie can have dropped."""
    return (kv.where((F.col("key_name") == name) & F.col("movie_id").between(INT_MIN, INT_MAX))
            .select(F.col("movie_id").cast("bigint").alias(JOIN_KEY), F.col("key_value").alias(column or name)))


def with_labels(movies: DataFrame, kv: DataFrame, names: list[str], how: str = "left") -> DataFrame:
    """Movies with one column per attribute name holding a stored label.

    A movie appears once per combination of its labels. With ``how='left'`` a name without labels gives
    NULL and keeps the movie; with ``how='inner'`` the movie must carry every name. Chained joins share the
    movie-key partitioning, so only the label sides are shuffled after the first join.
    """
    if how == "inner":
        movies = movies.where(F.col("movie_id").isNotNull())
    keyed = movies.withColumn(JOIN_KEY, spread_key(F.col("movie_id"), *movies.columns))
    for name in names:
        keyed = keyed.join(labels_named(kv, name), JOIN_KEY, how)
    return keyed.drop(JOIN_KEY)


def with_any_label(movies: DataFrame, kv: DataFrame) -> DataFrame:
    """Every stored label (any name) joined to each movie with the same key: one row per pair."""
    labels = (kv.where(F.col("movie_id").isNotNull())
              .select(F.col("movie_id").cast("bigint").alias(JOIN_KEY), "key_name", "key_value"))
    return (movies.where(F.col("movie_id").isNotNull())
            .withColumn(JOIN_KEY, F.col("movie_id").cast("bigint"))
            .join(labels, JOIN_KEY, "inner")
            .drop(JOIN_KEY))


def attach_attributes(movies: DataFrame, kv: DataFrame, names: list[str] = DERIVED_ATTRIBUTES) -> DataFrame:
    """Stored labels turned back into columns beside each movie's key and title."""
    return with_labels(movies.select("movie_id", "title"), kv, names, "left").select("movie_id", "title", *names)


def label_coverage(movies: DataFrame, kv: DataFrame) -> DataFrame:
    """Per release year and stored attribute name: movies, how many carry the attribute, and their share.

    Years without any such label count too. A label stored twice counts once, and a movie without a key carries none.
    """
    names = kv.agg(F.collect_set("key_name")).scalar()
    grid = (movies.groupBy("release_year").agg(F.count(F.lit(1)).alias("movies"))
            .select("release_year", "movies", F.explode(names).alias("key_name")))
    held = kv.where(F.col("movie_id").isNotNull()).select(F.col("movie_id").alias(JOIN_KEY), "key_name").distinct()
    found = (movies.where(F.col("movie_id").isNotNull())
             .select(F.col("movie_id").cast("bigint").alias(JOIN_KEY), F.col("release_year").alias("_year"))
             .join(held, JOIN_KEY).groupBy("_year", F.col("key_name").alias("_name")).agg(F.count(F.lit(1)).alias("_labelled")))
    labelled = F.coalesce("_labelled", F.lit(0).cast("bigint"))
    return (grid.join(found, F.col("release_year").eqNullSafe(F.col("_year")) & (F.col("key_name") == F.col("_name")), "left")
            .select("release_year", "key_name", "movies", labelled.alias("labelled"), (labelled / F.col("movies")).alias("share")))


def language_group_summary(movies: DataFrame, kv: DataFrame) -> DataFrame:
    """Per stored ``language_group`` label: movies, mean rating, and the share with known budget and revenue."""
    groups = labels_named(kv, "language_group").distinct()
    funded = F.count_if((F.col("budget") > 0) & (F.col("revenue") > 0))
    return (movies.where(F.col("movie_id").isNotNull())
            .select(F.col("movie_id").cast("bigint").alias(JOIN_KEY), "vote_average", "budget", "revenue")
            .join(groups, JOIN_KEY).groupBy("language_group")
            .agg(F.count(F.lit(1)).alias("movies"), mean_double(F.col("vote_average"), 1).alias("avg_rating"),
                 (funded / F.count(F.lit(1))).alias("funded_share")))


def _label_pairs(labels: DataFrame) -> DataFrame:
    return (labels.where(F.col("movie_id").isNotNull() & F.col("key_name").isin(DERIVED_ATTRIBUTES))
            .select(F.col("movie_id").cast("bigint").alias("movie_id"), "key_name", "key_value"))


def reconcile_attributes(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per attribute: pairs whose labels agree, disagree, are missing from or extra in the stored side.

    Each side is reduced to its set of labels per ``(movie_id, key_name)`` pair, and the two sets meet in one
    full outer join on the pair.
    """
    def sets(df: DataFrame, col: str) -> DataFrame:
        return _label_pairs(df).groupBy("movie_id", "key_name").agg(F.collect_set("key_value").alias(col))

    both = sets(computed, "computed").join(sets(stored, "stored"), ["movie_id", "key_name"], "full_outer")
    shared = F.size(F.array_intersect("computed", "stored")) > 0
    counts = both.groupBy("key_name").agg(
        F.count_if(F.col("computed").isNotNull() & F.col("stored").isNotNull() & shared).alias("matching"),
        F.count_if(F.col("computed").isNotNull() & F.col("stored").isNotNull() & ~shared).alias("different"),
        F.count_if(F.col("stored").isNull()).alias("missing"),
        F.count_if(F.col("computed").isNull()).alias("extra"),
    )
    names = both.sparkSession.createDataFrame([(n,) for n in DERIVED_ATTRIBUTES], "key_name string")
    return (names.join(counts, "key_name", "left")
            .select("key_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("matching", "different", "missing", "extra")])
            .orderBy("key_name"))


def stale_labels(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored labels that no longer match the label derived from the movie's current figures.

    One row per ``(movie_id, key_name)`` on both sides where no stored value equals the computed one.
    """
    comp = (_label_pairs(computed).groupBy("movie_id", "key_name")
            .agg(F.min("key_value").alias("computed_value")))
    kept = (_label_pairs(stored).groupBy("movie_id", "key_name")
            .agg(F.array_sort(F.collect_set("key_value")).alias("stored_values")))
    return (comp.join(kept, ["movie_id", "key_name"], "inner")
            .where(~F.array_contains("stored_values", F.col("computed_value")))
            .select(F.col("movie_id").cast("int").alias("movie_id"), "key_name", "stored_values",
                    "computed_value"))
