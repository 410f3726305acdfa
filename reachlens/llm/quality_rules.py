"""Quality rules whose thresholds follow the corpus.

Every document gets the usual counts (words, symbols, repeated lines, repeated
three-word windows).  Fixed cut-offs on such counts fit one language or site
and misjudge the next, so the limits are learned: a mergeable KLL quantile
sketch per language and source holds the distribution of each ratio, and a
document is rejected when it lies far outside its own group.  Everything runs
as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import fits, read, stored, without

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Groups up to this many rows of thresholds (under 100 bytes each) are broadcast.
MAX_BROADCAST_GROUPS = 100_000

#: Ratios that are judged, and how far above its group's median one lies at least when it rejects.
MARGINS = {"symbol_ratio": 0.05, "dup_line_ratio": 0.4, "repeat_ratio": 0.5}
#: A limit lies this many (75 % minus 50 %) quantile distances above the median.
REACH = 4.0
#: Smaller groups are judged by the merged sketches of all sources in their language.
MIN_GROUP = 100


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the text replaced by its counts.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with a
    word), n_dup_lines (those equal to an earlier line) and n_repeat_words (words
    in three-word windows found at least twice in the text).  A NULL text counts
    as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns(
        {
            "__words": words_of(text),
            "__lines": lines,
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        }
    ).drop(text_col)
    counted = split.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_lines": F.size("__lines").cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            # bits that hold a word's position; the rest of a window's number is its hash
            "__high": F.expr("shiftleft(-1L, length(bin(size(__words))))"),
        }
    )
    window = lambda word, i: (
        F.xxhash64(word, F.get("__words", i + 1), F.get("__words", i + 2))
        .bitwiseAND(F.col("__high"))
        .bitwiseOR(i.cast("long"))
    )
    starts = F.slice(F.transform("__words", window), 1, F.greatest(F.size("__words") - 2, F.lit(0)))
    # sorted, so that equal windows are neighbours
    sorted_windows = counted.withColumn("__windows", F.sort_array(starts))
    same = lambda x, other: F.coalesce(
        x.bitwiseXOR(F.get("__windows", other)).bitwiseAND(F.col("__high")) == 0, F.lit(False)
    )
    repeated = F.filter("__windows", lambda x, i: same(x, i - 1) | same(x, i + 1))
    positions = sorted_windows.withColumn(
        "__at", F.transform(repeated, lambda x: x.bitwiseAND(F.bitwise_not(F.col("__high"))))
    )
    covered = F.array_distinct(F.flatten(F.transform("__at", lambda i: F.array(i, i + 1, i + 2))))
    return positions.withColumn("n_repeat_words", F.size(covered).cast("long")).drop(
        "__words", "__lines", "__high", "__windows", "__at"
    )


def with_ratios(counts: DataFrame) -> DataFrame:
    ratio = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counts.withColumns(
        {
            "symbol_ratio": ratio("n_symbols", "word_chars"),
            "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
            "repeat_ratio": ratio("n_repeat_words", "n_words"),
        }
    )


def ratio_sketches(ratios: DataFrame) -> DataFrame:
    """One KLL sketch of every ratio per language and source; sketches of new data can be merged in."""
    return ratios.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in MARGINS]
    )


def limits(sketches: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """The highest accepted value of every ratio, per language and source."""
    by_lang = sketches.groupBy(F.col("lang").alias("__lang")).agg(
        *[F.kll_merge_agg_double(r).alias(f"__{r}") for r in MARGINS]
    )
    chosen = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("__lang")))

    def limit(ratio: str) -> Column:
        sketch = F.when(F.col("n") >= min_group, F.col(ratio)).otherwise(F.col(f"__{ratio}"))
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        return middle + F.greatest(REACH * (upper - middle), F.lit(MARGINS[ratio]))

    return chosen.select(
        F.col("lang").alias("__lang"),
        F.col("source").alias("__source"),
        *[limit(r).alias(f"max_{r}") for r in MARGINS],
    )


def judge_quality(docs: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang, source, counts, ratios, limits and the verdict.

    ``base_failed`` marks texts under 50 words or with over half of their words
    in repeated three-word windows; ``kept`` is false for these and for
    documents above one of their group's limits.  NULL and empty texts fail,
    NULL languages and sources form groups of their own, and repeated rows are
    judged each.  Other columns are not read.
    """
    counts = with_ratios(with_counts(docs.select("doc_id", "lang", "source", "text")))
    counts = stored(counts, "quality-counts")  # read twice: for the limits and for the verdict
    group_limits = stored(limits(ratio_sketches(counts), min_group), "quality-limits")
    if fits(group_limits, MAX_BROADCAST_GROUPS):
        group_limits = F.broadcast(group_limits)
    same_group = F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    within = F.lit(True)
    for ratio in MARGINS:
        within = within & (F.col(ratio) <= F.col(f"max_{ratio}"))
    judged = counts.join(group_limits, same_group, "left").drop("__lang", "__source")
    return judged.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & within)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return without(docs, lambda rows: judge_quality(rows).filter(~F.col("kept")), "lang", "source")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return judge_quality(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *MARGINS,
    )
