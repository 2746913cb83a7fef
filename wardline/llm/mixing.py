"""Mixing sources to target weights.

The words of each source, read document after document, are cut into blocks
of fixed length. A source's target buys a number of slots for its blocks. The
slots are dealt over the output shards at random, so the counts of a source
per shard are one multinomial draw, and slot j of a source holds the block
that a pseudorandom permutation of its block numbers gives for j. A target
above the source's size starts the permutation anew: no block is drawn twice
before every block was drawn once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.columns import WHITE_SPACE, saved, with_offset, words_of
from wardline.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)      # by source in code point order, repeating
SHARE = 1.5                    # size of the mix, as a share of all words
MOST_REPEATS = 2               # a source is used at most so many times
BLOCK_WORDS = 128
SHARD_BLOCKS = 8192            # mean number of blocks of an output shard
SEED = 20
SHUFFLE_ROUNDS = 12
SEGMENT = 4096                 # slots made by one row at a time
TASK_SLOTS = 1 << 17           # slots made by one task, about


def set_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    The mix holds ``share`` times all words, split by weight. A source stops
    at ``most`` times its size; what it cannot take is shared by weight among
    the others until none is above. Sources are visited by the level at which
    they fill up, so running sums give the final level in one pass. The table
    has one row per source, however large the corpus is.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    level = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier = level.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (sizes.withColumn("_weight", weight)
              .withColumn("_cap", (F.col("source_size") * most).cast("double"))
              .withColumn("_total", F.sum("source_size").over(everyone) * share)
              .withColumn("_all", F.sum("_weight").over(everyone))
              .withColumn("_level", (F.col("_total") - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
                          / (F.col("_all") - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))))
              .withColumn("_full", F.col("_cap") <= F.col("_level") * F.col("_weight")))
    full = F.col("_full")
    rest = F.try_divide(
        F.col("_total") - F.sum(F.when(full, F.col("_cap")).otherwise(0.0)).over(everyone),
        F.col("_all") - F.sum(F.when(full, F.col("_weight")).otherwise(0.0)).over(everyone))
    return ranked.withColumn("target", F.when(full, F.col("_cap")).otherwise(rest * F.col("_weight"))).drop(
        "_weight", "_cap", "_total", "_all", "_level", "_full")


def permuted(index: Column, size: Column, key: Column, rounds: int = SHUFFLE_ROUNDS) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 .. ``size`` - 1.

    Each round pairs every x with (pivot - x) mod size and swaps the pair or
    not, as a hash of its larger member says. That maps the range onto itself
    for any size, without a table.
    """
    def swap(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, i), size) - x, size)
        return F.when(F.xxhash64(key, i, F.greatest(x, partner)).bitwiseAND(1) == 1, partner).otherwise(x)
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), swap)


def draw_blocks(sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """Turn (source_id, source_size, target) into slots: source_id, shard,
    epoch (how often the source was used up before) and block."""
    blocks = F.ceil(F.col("source_size") / block_words)
    used = F.floor(F.col("target") / F.col("source_size"))
    slots = used * blocks + F.round(
        (F.col("target") / F.col("source_size") - used) * blocks).cast("long")
    bought = sources.where("source_size > 0").select(
        "source_id", blocks.alias("blocks"), slots.alias("slots")).where("slots > 0")
    total = bought.agg(F.sum("slots")).first()[0] or 0
    shards = max(1, -(-total // SHARD_BLOCKS))
    last = F.col("slots") - 1
    segments = bought.withColumn("segment", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last / SEGMENT))))
    # A fixed number of partitions: Spark would judge the rows by their size
    # before they multiply.
    tasks = -(-total // TASK_SLOTS) or 1
    each = segments.repartition(tasks, "source_id", "segment").withColumn("slot", F.explode(F.sequence(
        F.col("segment") * SEGMENT, F.least(last, F.col("segment") * SEGMENT + (SEGMENT - 1)))))
    epoch = F.floor(F.col("slot") / F.col("blocks"))
    return each.select(
        "source_id", F.pmod(F.xxhash64(F.lit(seed), "source_id", "slot"), F.lit(shards)).alias("shard"),
        epoch.alias("epoch"),
        permuted(F.pmod("slot", "blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "source_id", epoch)).alias("block"))


def place_documents(docs: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Lay the documents of each source in a row.

    Returns the documents (columns ``order``, source, size, source_id and
    ``start``, the words of the source before the document) and the sources
    with their targets. ``order`` should tell rows apart.
    """
    slim = saved(docs.select(*order, "source", F.size(words_of("text")).cast("long").alias("size")), "mix_sizes")
    sources = saved(set_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumn(
        "source_id", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))), "mix_targets")
    named = slim.join(sources.select(F.col("source").alias("_source"), "source_id", "source_size", "target"),
                      F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return with_offset(named, ["source_id"], [*order, "size"], F.col("size"), "start"), sources


def mix(placed: DataFrame, sources: DataFrame, keep: list[str], block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as pieces of documents: ``keep``, source_id, start, shard, epoch,
    block, and the words ``from_word`` (included) to ``to_word`` (excluded).

    Documents and slots meet on (source, block number), which spreads a large
    source over all tasks. Slots grow with the corpus, so they are never
    broadcast, though their estimated size is small.
    """
    first, end = F.col("start"), F.col("start") + F.col("size")
    pieces = placed.where("size > 0").select(
        *keep, "source_id", "start", "size",
        F.explode(F.sequence(F.floor(first / block_words), F.floor((end - 1) / block_words))).alias("block"))
    low = F.greatest(F.col("block") * block_words, first) - first
    high = F.least((F.col("block") + 1) * block_words, end) - first
    return pieces.withColumns({"from_word": low, "to_word": high}).drop("size").join(
        draw_blocks(sources, block_words).hint("merge"), ["source_id", "block"])


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Apply the mix: the drawn text, with the columns of ``docs``.

    Each row is an unbroken run of drawn words of one document, with the white
    space between them; a document drawn whole keeps its text as it is, and
    one drawn twice comes twice. ``n_chars`` follows the text. Other columns may
    have any names.
    """
    keyed = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_doc"),
                        F.xxhash64(*docs.columns).alias("_row"))
    placed, sources = place_documents(keyed, ["doc_id", "_row"])
    placed = saved(placed, "mix_places")
    drawn = mix(placed, sources, ["doc_id", "_row"])
    run = Window.partitionBy("source_id", "start", "epoch").orderBy("block")
    runs = (drawn.withColumn("_run", F.col("block") - F.row_number().over(run))
            .groupBy("doc_id", "_row", "start", "epoch", "_run")
            .agg(F.min("from_word").alias("_from"), F.max("to_word").alias("_to")))
    # Equal rows have one key; each of their places draws from the same text.
    texts = keyed.select(F.col("doc_id").alias("_id"), "_row", "_doc", "text").dropDuplicates(["_id", "_row"])
    found = runs.withColumnRenamed("_row", "_key").join(
        texts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_row")))
    whole = (F.col("_from") == 0) & (F.col("_to") == F.size(words_of("text")))
    # Each part is a word with the white space that follows it.
    parts = F.split(F.regexp_replace("text", f"^{WHITE_SPACE}", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = F.array_join(F.slice(parts, (F.col("_from") + 1).cast("int"), (F.col("_to") - F.col("_from")).cast("int")), "")
    out = found.withColumn("text", F.when(whole, F.col("text")).otherwise(cut))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return out.select(*[new.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns])


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all ``documents`` and report how many words of each the mix takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    placed, sources = place_documents(docs, ["doc_id"])
    placed = saved(placed, "mix_places")
    taken = (mix(placed, sources, []).groupBy("source_id", "start")
             .agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken")))
    # Documents without words share their start with the next one.
    some = placed.where("size > 0").join(taken, ["source_id", "start"], "left")
    none = placed.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    return some.unionByName(none, allowMissingColumns=True).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
