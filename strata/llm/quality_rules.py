"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one integer whose bit k is set if rule k failed. A policy is a named,
versioned set of rules, that is, a mask: applying it, comparing policies or
asking what a rule removes alone needs only integer operations on the
ledger, never the texts.

Everything is a composition of built-in column functions. Null and empty
texts have no words and fail the minimum length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import unused_name

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _less(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_positions(windows: Column) -> Column:
    """Ascending positions of the values that occur more than once in an array of hashes."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    pairs = F.zip_with(
        ordered,
        F.slice(ordered, F.lit(2), F.size(windows)),
        lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")),
    )
    return F.sort_array(F.array_distinct(F.flatten(pairs)))


def _covered(positions: Column, width: int) -> Column:
    """Number of words inside windows of ``width`` words that start at ascending ``positions``."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("total"))

    def add(state: Column, at: Column) -> Column:
        fresh = at + width - F.greatest(at, state["end"])
        return F.struct((at + width).alias("end"), (state["total"] + fresh).alias("total"))

    return F.aggregate(positions, start, add, lambda state: state["total"])


def measure(docs: DataFrame, text_col: str = "text", into: str = "measures") -> DataFrame:
    """Add struct ``into`` with the counts that the rules read.

    The steps are separate projections whose results are used several times,
    so each text is split once.
    """
    words, lines, windows = (unused_name(docs, n) for n in ("_words", "_lines", "_windows"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    shifted = [F.col(words), *(F.slice(F.col(words), F.lit(k + 1), F.greatest(F.size(words), F.lit(1)))
                               for k in range(1, WINDOW))]
    full = F.slice(F.arrays_zip(*shifted), F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    some_repeat = F.size(F.array_distinct(F.col(windows))) < F.size(windows)
    repeated = F.when(some_repeat, _covered(_repeated_positions(F.col(windows)), WINDOW)).otherwise(F.lit(0))
    return (
        docs.withColumn(words, F.array_remove(F.split(text, SPACE), ""))
        .withColumn(windows, F.transform(full, lambda w: F.xxhash64(w)))
        .withColumn(lines, F.filter(F.split(text, "\n"), lambda line: F.trim(_less(line, "\t\x0b\x0c\r")) != ""))
        .withColumn(into, F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            (F.length(text) - F.length(_less(text, SYMBOLS))).cast("bigint").alias("n_symbols"),
            F.size(lines).cast("bigint").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            repeated.cast("bigint").alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        ))
        .drop(words, lines, windows)
    )


@dataclass(frozen=True)
class Rule:
    """A condition on the measures, in SQL, that is true if the document fails."""

    name: str
    fails: str


#: The position of a rule is its bit. Add rules at the end; never reorder them, since stored ledgers hold the bits.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_lines >= 4 AND 10 * n_dup_lines > 3 * n_lines"),
    Rule("capitals", "10 * n_capitals > 4 * word_chars"),
    Rule("long_words", "word_chars > 100 * n_words"),
)

#: Rules that a policy applies, by name and version.
POLICIES = {
    "base-1": ("few_words", "repeated_words"),
    "strict-1": tuple(rule.name for rule in RULES),
}


def policy_mask(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule.name in POLICIES[policy])


def rule_ledger(docs: DataFrame, text_col: str = "text", into: str = "ledger") -> DataFrame:
    """Add struct ``into``: the measures and ``failed``, the bits of the rules that the text fails."""
    measures = unused_name(docs, "_measures")
    measured = measure(docs, text_col, measures)
    names = [f.name for f in measured.schema[measures].dataType.fields]

    def fails(rule: Rule) -> str:
        return " ".join(f"`{measures}`.{token}" if token in names else token for token in rule.fails.split())

    failed = " | ".join(f"IF({fails(rule)}, {1 << i}L, 0L)" for i, rule in enumerate(RULES))
    fields = [F.col(measures)[n].alias(n) for n in names]
    return measured.withColumn(into, F.struct(*fields, F.expr(failed).alias("failed"))).drop(measures)


def passes(failed: Column, policy: str) -> Column:
    return failed.bitwiseAND(F.lit(policy_mask(policy)).cast("bigint")) == 0


def ablations(failed_bits: DataFrame, policy: str, bits_col: str = "failed") -> DataFrame:
    """Per rule of the policy: documents failing it, and documents it alone removes.

    Documents are first counted per distinct bit pattern, of which there are
    at most two to the number of rules.
    """
    mask = policy_mask(policy)
    patterns = failed_bits.groupBy(F.col(bits_col).bitwiseAND(F.lit(mask).cast("bigint")).alias("bits")).count()
    rules = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("bigint").alias("bit"))
             for i, r in enumerate(RULES) if mask >> i & 1]
    hit = F.col("r.bit").bitwiseAND(F.col("bits")) != 0
    return (
        patterns.select("bits", "count", F.explode(F.array(*rules)).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
        )
    )


def keep_good(docs: DataFrame, text_col: str = "text", policy: str = "strict-1") -> DataFrame:
    """The documents that pass the policy, with their columns unchanged.

    The verdict includes a row number, which is never negative. The optimizer
    doesn't move a filter below a column that numbers rows; otherwise it would
    write the measurements into the filter, once for every place that reads them.
    """
    into, kept = unused_name(docs, "_ledger"), unused_name(docs, "_kept")
    verdict = (F.monotonically_increasing_id() >= 0) & passes(F.col(into)["failed"], policy)
    return rule_ledger(docs, text_col, into).withColumn(kept, verdict).filter(kept).drop(into, kept)
