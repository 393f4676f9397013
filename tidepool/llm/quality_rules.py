"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects documents whose share of symbols, repeated lines, repeated
phrases and so on lies above a cutoff. A fixed grid of cutoffs is tested on
labelled good documents, from the most lenient down: an exact binomial tail
says how likely so few rejections would be if the cutoff really rejected more
than its allowed share of good documents. Within a rule and stratum the tests
go in a fixed order, which needs no correction; over rules and strata the
error is divided evenly (Bonferroni). So with probability ``1 - ERROR`` no
stratum loses more than ``LOSS`` of its good documents to all rules together.
A stratum with too few labels for that promise gets no cutoff and keeps its
documents. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.lookup import small_side
from tidepool.session import materialize
from tidepool.sources.tables import read_table

#: Largest share of good documents that a stratum may lose, and the chance that one loses more.
LOSS = 0.03
ERROR = 0.05
#: Steps of the cutoff grid between a rule's value of 0 and 1.
GRID = 200

BLANKS = " \t\n\x0b\f\r"

#: What each rule looks at, as a share between 0 and 1: higher is worse.
RULES = {
    "symbols": "least(1.0D, n_symbols / greatest(word_chars, 1))",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "long_words": "least(1.0D, word_chars / greatest(n_words, 1) / 50)",
}


def _repeated_words(words: Column, windows: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twins(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda x, k: (x["h"] == F.get(sorted_windows, k - 1)["h"]) | (x["h"] == F.get(sorted_windows, k + 1)["h"]),
        )

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - x, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("bigint"), lambda total, x: total + x)

    # each step is bound to a name of its own, so that it is computed once per document
    found = F.transform(F.array(placed), twins)
    starts = F.transform(found, lambda hits: F.sort_array(F.transform(hits, lambda x: x["i"])))
    counted = F.get(F.transform(starts, covered), 0)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("bigint")).otherwise(counted)


def text_measures(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``document``, a struct of the columns in ``keep`` (all by default), and ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_lines``, ``n_dup_lines``, ``n_repeat_words`` and ``n_capitals`` of each whole ``text``; a null text counts as empty.

    Words are runs without blanks; lines count only if they hold a word. No documents give no rows."""
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = F.struct(*(docs.columns if keep is None else keep)).alias("document")
    cut = docs.select(kept, text.alias("_text")).withColumn(
        "_words", F.filter(F.split("_text", f"[{BLANKS}]+"), lambda w: w != "")
    ).withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: F.trim(x, F.lit(BLANKS)) != ""))
    n = F.size("_words")
    following = F.transform(
        "_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))
    )
    measured = cut.withColumn(
        "_windows", F.when(n >= 3, F.slice(following, F.lit(1), n - 2)).otherwise(F.array().cast("array<bigint>"))
    )
    return measured.select(
        "document",
        n.cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("_text", "[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("_words"), F.col("_windows")).alias("n_repeat_words"),
        F.length(F.regexp_replace("_text", r"[^\p{Lu}]+", "")).cast("bigint").alias("n_capitals"),
    )


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The exact probability of at most ``k`` hits in ``n`` trials of chance ``p``, summed in logarithms."""
    odds = F.log(F.lit(p / (1 - p)))
    start = F.struct((n * F.log(F.lit(1 - p))).alias("log"), F.exp(n * F.log(F.lit(1 - p))).alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        log = acc["log"] + F.log((n - i + 1) / i) + odds
        return F.struct(log.alias("log"), (acc["sum"] + F.exp(log)).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda acc: acc["sum"])


def safe_cutoffs(good: DataFrame, stratum: str, rules: list[str], loss: float = LOSS, error: float = ERROR) -> DataFrame:
    """``(stratum, rule, cutoff)``: for each stratum and rule the lowest cutoff proven
    to reject at most ``loss / len(rules)`` of its good documents; none where no cutoff is proven.

    ``good`` holds one row per labelled good document with a value from 0 to 1 per rule."""
    share = loss / len(rules)
    cells = good.select(
        F.col(stratum).alias("stratum"),
        F.explode(F.create_map(*[x for r in rules for x in (F.lit(r), F.ceil(F.col(r) * GRID).cast("int"))])).alias("rule", "cell"),
    ).groupBy("stratum", "rule", "cell").agg(F.count(F.lit(1)).alias("rows"))
    # the table below has at most strata x rules x (GRID + 1) rows
    totals = cells.groupBy("stratum", "rule").agg(F.sum("rows").alias("n"), F.collect_list(F.struct("cell", "rows")).alias("cells"))
    above = F.aggregate(
        F.filter("cells", lambda c: c["cell"] > F.col("step")), F.lit(0).cast("bigint"), lambda total, c: total + c["rows"]
    )
    tested = totals.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(GRID)))).select("stratum", "rule", "n", "step", above.alias("k"))
    tests = totals.agg(F.greatest(F.count(F.lit(1)), F.lit(1)).alias("tests"))
    likely = F.when(F.col("k") <= F.col("n") * share, binomial_tail(F.col("k"), F.col("n"), share)).otherwise(1.0)
    proven = tested.join(F.broadcast(tests)).where(likely <= F.lit(error) / F.col("tests"))
    return proven.groupBy("stratum", "rule").agg((F.min("step") / GRID).alias("cutoff"))


def judge_documents(measured: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``failed_rules`` to the rows of ``text_measures``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good); a document labelled
    both ways counts as bad. The document's column ``stratum`` names its stratum, where
    null counts as empty. Without good labels only the two fixed rules hold. A document is kept if it has at least 50 words, at
    most half of them in repeated phrases, and no rule's value above its stratum's cutoff."""
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    valued = measured.withColumn("base_failed", base).withColumns({f"_{r}": F.expr(e) for r, e in RULES.items()})
    quality = labels.groupBy("doc_id").agg(F.min("quality").alias("_quality")).where("_quality = 1")
    own = F.coalesce(F.col("document")[stratum], F.lit(""))
    good = valued.where(~F.col("base_failed")).join(quality, F.col("document.doc_id") == F.col("doc_id"), "left_semi").withColumn("_stratum", own)
    cutoffs = safe_cutoffs(good.withColumnsRenamed({f"_{r}": f"rule_{r}" for r in RULES}), "_stratum", [f"rule_{r}" for r in RULES])
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    joined = valued.join(small_side(by_stratum), own == F.col("stratum"), "left")
    failed = F.array_compact(F.array(*[F.when(F.col(f"_{r}") > F.col("_cutoffs")[f"rule_{r}"], F.lit(r)) for r in RULES]))
    return joined.withColumn("failed_rules", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    ).select(*measured.columns, "base_failed", "kept", "failed_rules")


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the quality rules keep, with what they were measured on."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "text")
    measured = materialize(text_measures(docs, ["doc_id", "lang"]), "measures")
    judged = judge_documents(measured, read_table(spark, root, "labels"))
    return judged.select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules",
    )
