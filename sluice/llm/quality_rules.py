"""Quality rules whose thresholds keep a promise: at most a small share of good texts is lost.

Fixed limits on length and repetition come first. Further rules reject texts whose measure lies above a threshold, and the
thresholds come from labelled texts. For each stratum (the texts of one language) and rule, thresholds are tried from the
most lenient to the strictest. One is allowed as long as the labelled good texts it rejects are too few for a false
rejection rate above the limit, by an exact binomial test; the first failure ends the row, so the thresholds of one rule
need no further correction. The error level is divided by the number of strata and rules, and the limit by the number of
rules. So with confidence ``1 - ERROR`` no stratum loses more than ``LOST`` of its good texts to all rules together. Of the
allowed thresholds the one that rejects most bad texts, less the good ones, is taken. A stratum with too few labels has none.

Everything runs in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.labelled import labels
from sluice.llm.textarrays import documents
from sluice.session import saved

LEAST_WORDS = 10
REPEATED_PERCENT = 20  # of the words
WINDOW = 5
SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\x0c\r"
LOST = 0.05
ERROR = 0.05
SMALL_STRATA = 100_000

MEASURES = {  # of a text with at least one word
    "symbols": "try_divide(n_symbols, n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_words)",
}
# Thresholds to try, from the most lenient to the strictest.
THRESHOLDS = {
    "symbols": (2.0, 1.0, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1),
    "word_length": (15.0, 12.0, 10.0, 9.0, 8.0, 7.5, 7.0, 6.5, 6.0),
    "repeated_lines": (0.2, 0.1, 0.05, 0.03, 0.02, 0.01),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """Number of words that lie in a window of ``width`` words which the list holds twice or more."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (width - 1)), lambda k: F.xxhash64(F.slice(words, k, width)))

    def covered(found: Column) -> Column:
        # Equal windows lie side by side once sorted.
        ordered = F.sort_array(F.transform(found, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
        twice = _with(ordered, lambda rows: F.filter(rows, lambda row, k: (
            F.get(rows, k - 1)["window"] == row["window"]) | (F.get(rows, k + 1)["window"] == row["window"])))
        places = F.sort_array(F.transform(twice, lambda row: row["at"]))
        start = F.struct(F.lit(0).alias("covered"), F.lit(-width).alias("last"))
        return F.aggregate(places, start, lambda sum_, at: F.struct(
            (sum_["covered"] + F.least(F.lit(width), at - sum_["last"])).alias("covered"), at.alias("last")),
            lambda sum_: sum_["covered"])

    return F.when(F.size(words) < width, 0).otherwise(_with(windows, lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))))


def measure(docs: DataFrame, text_column: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """Counts of every text: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier one), ``n_repeat_words`` and ``base_failed``, after the columns in ``keep``.

    Null and empty texts have no words, so they fail.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    kept = [column.alias(name) for name, column in (keep or {}).items()]
    words = F.array_remove(F.split(F.translate(text, WHITE, " " * len(WHITE)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE, "") != "")
    counted = docs.select(
        *kept, words.alias("words"), lines.alias("lines"), F.length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    found = counted.select(
        *(keep or {}), F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed)


def binomial_tail(hits: Column, size: Column, chance: float) -> Column:
    """Probability of at most ``hits`` of ``size`` events that each happen with ``chance``; 1 from the mean on."""
    steps = F.sequence(F.lit(0).cast("long"), hits)
    # The last term through logarithms, and the others from the last one down.
    last = F.aggregate(steps, F.lit(0.0), lambda sum_, k: sum_ + F.when(k == 0, 0.0).otherwise(F.log((size - hits + k) / k)),
                       lambda sum_: F.exp(sum_ + hits * F.log(F.lit(chance)) + (size - hits) * F.log(F.lit(1 - chance))))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term"))
    share = F.aggregate(steps, start, lambda at, k: F.struct(
        (at["sum"] + at["term"]).alias("sum"),
        (at["term"] * (hits - k) / (size - hits + k + 1) * ((1 - chance) / chance)).alias("term")), lambda at: at["sum"])
    return F.when(hits >= size * chance, 1.0).otherwise(last * share)


def choose_thresholds(labelled: DataFrame, lost: float = LOST, error: float = ERROR) -> tuple[DataFrame, int]:
    """One threshold per ``stratum`` and rule, from measured texts with ``good`` (1 or 0); and the number of strata.

    Returns a row per stratum with a column per rule, which is null if no threshold is allowed.
    """
    tries = [(rule, step, cut) for rule, cuts in THRESHOLDS.items() for step, cut in enumerate(cuts)]
    over = [F.expr(MEASURES[rule]) > cut for rule, _, cut in tries]
    counts = labelled.where("not base_failed").groupBy("stratum").agg(
        F.count_if(F.col("good") == 1).alias("size"),
        F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(step).alias("step"), F.lit(cut).alias("cut"),
                           F.count_if(above & (F.col("good") == 1)).alias("lost"),
                           F.count_if(above & (F.col("good") == 0)).alias("caught"))
                  for (rule, step, cut), above in zip(tries, over))).alias("tries"))
    counts = saved(counts)
    strata = counts.count()
    row = Window.partitionBy("stratum", "rule").orderBy("step")  # as many rows as there are thresholds to try
    chance = binomial_tail(F.col("lost"), F.col("size"), lost / len(THRESHOLDS))
    tested = counts.select("stratum", "size", F.inline("tries")) \
        .withColumn("allowed", F.min(chance <= error / max(1, strata * len(THRESHOLDS))).over(row)).where("allowed")
    best = tested.groupBy("stratum").pivot("rule", list(THRESHOLDS)).agg(
        F.max_by("cut", F.struct(F.col("caught") - F.col("lost"), -F.col("step"))))
    return best, strata


def judge(docs: DataFrame, marks: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          stratum_column: str = "lang") -> DataFrame:
    """Measures of every text, as ``measure`` gives them, and ``kept``: whether it passes all rules.

    ``marks`` holds the ids of labelled texts and ``quality`` (1 good, 0 bad, others are ignored); an id marked as both is
    bad. Null strata form one of their own. Null ids and repeated rows pass through. An empty table gives an empty result.
    """
    found = saved(measure(docs, text_column, {
        "id": F.col(id_column), "stratum": F.coalesce(F.col(stratum_column).cast("string"), F.lit("und"))}))
    marks = marks.where("quality in (0, 1)").groupBy(F.col(id_column).alias("id")).agg(F.min("quality").alias("good"))
    best, strata = choose_thresholds(found.join(marks, "id"))
    above = [F.coalesce(F.expr(MEASURES[rule]) > F.col(rule), F.lit(False)) for rule in THRESHOLDS]
    judged = found.join(F.broadcast(best) if strata <= SMALL_STRATA else best, "stratum", "left")
    return judged.select(F.col("id").alias(id_column), *found.columns[2:],
                         F.when(F.col("base_failed"), False).otherwise(~F.greatest(*above)).alias("kept"))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    return judge(documents(spark, tables), labels(spark, tables))
