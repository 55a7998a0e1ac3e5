"""Mixing text sources to target weights by repeating or leaving out documents.

Each source gets a target number of words; every document of the source should
then occur target / size times on average. The whole part of that factor is the
number of sure copies. The fractions are rounded by the pivotal method: two
documents pair up and one hands its fraction to the other, at random with the
chance that keeps both expectations, until one of them is whole. Documents pair
with ones of like length, so the words taken stay close to the target.

The pairing runs as a reduction tree. Groups of bounded size are settled at once,
each leaves at most one fraction, and the fractions that are left meet in the
next level. All of it is DataFrame functions; random numbers are hashes of the
documents, so a rerun gives the same mix.

Null texts have no words and are taken once at most; null sources form one
source. Rows that are equal in id, source, length and text share one decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.ranking import rank_rows
from chirpflow.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
# Sources weigh these shares in turn.
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
# Documents that are settled together.
GROUP = 64

_KEY = ["doc_id", "source", "size", "text_hash"]


def _source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """``source, source_size, target`` from the words of each source.

    Sources share all words by weight. One whose share is above its limit gets
    the limit, and the others share what is left, until none is above.
    """
    ranked = rank_rows(sizes, [F.col("source").asc_nulls_last()], rank_col="place")
    sources = ranked.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight")
    ).checkpoint()
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    limit = F.col("source_size") * most_copies
    # Words for one unit of weight; it only grows, so a source at its limit stays there.
    level, capped = 0.0, -1
    while True:
        full = limit < level * F.col("weight")
        state = sources.agg(F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if state[0] == capped or not state[2]:
            break
        capped, level = state[0], (total - (state[1] or 0)) / state[2]
    return sources.select("source", "source_size", F.least(limit.cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def _chance(*columns: Column) -> Column:
    """A number from 0 to 1 that depends on the columns only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / float(1 << 40)


def _duel(state: Column, unit: Column) -> Column:
    """Pair the open document with the next one; one becomes whole, the other stays open."""
    open_ = state["open"]
    both = open_["part"] + unit["part"]
    chance = _chance(open_["doc_id"], open_["text_hash"], unit["doc_id"], unit["text_hash"])
    # Below 1 in all, one gives everything away; else one is filled up to 1.
    under = both < 1
    open_gains = F.when(under, chance * both < open_["part"]).otherwise(chance * (2 - both) < 1 - unit["part"])
    rest = F.when(under, both).otherwise(both - 1)
    # The document that stays open, and the other with its decision.
    stays_open = F.when(under, open_gains).otherwise(~open_gains)
    winner = F.when(stays_open, open_).otherwise(unit).withField("part", rest)
    settled = F.when(stays_open, unit).otherwise(open_).withField("part", F.when(under, F.lit(0.0)).otherwise(F.lit(1.0)))
    first = open_.isNull()
    return F.struct(
        F.when(first, unit).otherwise(winner).alias("open"),
        F.when(first, state["done"]).otherwise(F.concat(state["done"], F.array(settled))).alias("done"),
    )


def _settle(units: DataFrame, group: list[str]) -> DataFrame:
    """One level of the tree: settled documents have part 0 or 1, each group leaves at most one open."""
    kind = units.schema["unit"].dataType.simpleString()
    ordered = F.transform(F.sort_array(F.collect_list(F.struct((-F.col("unit.size")).alias("order"), "unit"))), lambda x: x["unit"])
    start = F.struct(F.lit(None).cast(kind).alias("open"), F.array().cast(f"array<{kind}>").alias("done"))
    folded = units.groupBy(*group).agg(ordered.alias("units")).select(F.aggregate("units", start, _duel).alias("state"))
    return folded.select(F.inline(F.concat("state.done", F.array("state.open"))))


def plan_mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often to take each distinct document.

    Returns ``doc_id, source, size, text_hash, rows, source_size, target, copies``:
    ``rows`` equal rows, each to be taken ``copies`` times.
    """
    shared_dir(documents.sparkSession)
    units = mix_keys(documents).groupBy(*_KEY).agg(F.count("*").alias("rows")).checkpoint()
    targets = _source_targets(units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size")), weights, most_copies)
    # Documents of like length form classes, four to a doubling; each is dealt into groups of bounded size.
    length_class = F.floor(4 * F.log2(F.col("size") * F.col("rows") + 1)).cast("int")
    classes = units.groupBy("source", length_class.alias("length_class")).agg(F.count("*").alias("units"))
    classes = classes.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("of").withColumnsRenamed({"source": "of", "length_class": "of_class"})
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    placed = units.join(classes, F.col("source").eqNullSafe(F.col("of")) & (length_class == F.col("of_class")))
    # A factor a hair below a whole number is that number.
    placed = placed.withColumn("factor", F.round(factor, 9)).withColumn("sure", F.floor("factor"))
    unit = F.struct(*_KEY, "rows", "source_size", "target", "sure", (F.col("factor") - F.col("sure")).alias("part"))
    level = placed.select("of", "of_class", F.pmod(F.xxhash64("doc_id", "text_hash"), F.ceil(F.col("units") / GROUP)).alias("deal"), unit.alias("unit"))
    settled = _settle(level, ["of", "of_class", "deal"]).checkpoint()

    done = [settled.where("part in (0, 1)")]
    rest = settled.where("part not in (0, 1)")
    while True:
        largest = rest.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        if largest <= 1:
            break
        deal = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(len(done))), F.lit(-(-largest // GROUP)))
        settled = _settle(rest.select("source", deal.alias("deal"), F.struct(*rest.columns).alias("unit")), ["source", "deal"]).checkpoint()
        done.append(settled.where("part in (0, 1)"))
        rest = settled.where("part not in (0, 1)")
    # The last fraction of a source is drawn by itself.
    done.append(rest.withColumn("part", (_chance("doc_id", "text_hash") < F.col("part")).cast("double")))
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole.select(*_KEY, "rows", "source_size", "target", (F.col("sure") + F.col("part")).cast("int").alias("copies"))


def mix_keys(documents: DataFrame) -> DataFrame:
    """The columns that tell documents apart: ``doc_id, source, size`` (words) and ``text_hash``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select(F.col("doc_id"), F.col("source"), size.alias("size"), F.xxhash64("text").alias("text_hash"))


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``documents`` with each row as often as the mix takes it, columns unchanged."""
    plan = plan_mix(documents, weights, most_copies).where("copies > 0")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return rows.join(plan, same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_report(plan: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken`` (words the mix takes of it)."""
    rows = plan.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
