"""Judging the quality of texts by simple rules, and the rules by their effect.

Each rule is evaluated once.  The ledger keeps what was measured and one bit
for every rule that a text fails.  A policy is a named, versioned choice of
rules, so trying another policy, or a policy without one of its rules, is a
bitwise test on the ledger and never reads a text again.

Everything is a column expression: one scan of the texts, no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD, SPACE = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"

#: What each text is measured by, in the order of the ledger's columns.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations")

#: When a text fails each rule.  A rule keeps its place, and so its bit, for good.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_phrases": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 100 * F.col("n_symbols") > 10 * F.col("n_words"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
    "word_length": lambda: (F.col("word_chars") < 3 * F.col("n_words")) | (F.col("word_chars") > 12 * F.col("n_words")),
    "capitals": lambda: 100 * F.col("n_capitals") > 30 * F.col("word_chars"),
    "exclamations": lambda: 100 * F.col("n_exclamations") > 10 * F.col("n_words"),
}


@dataclass(frozen=True)
class Policy:
    """The rules that a text must not fail."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(rule_bit(r) for r in self.rules)

    def keeps(self, failed: str = "failed_rules") -> Column:
        return F.col(failed).bitwiseAND(F.lit(self.mask)) == 0


BASE = Policy("base", 1, ("few_words", "repeated_phrases"))
STRICT = Policy("strict", 1, tuple(RULES))


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add every measure and ``failed_rules`` to each document.

    Words stand between white space; characters are code points.  A line counts
    as repeated when it holds a word and equals an earlier one.
    ``n_repeat_words`` are the words inside any three-word phrase that the text
    holds twice or more.  Null and empty texts have no words and fail the rules
    on too little text.  Rows are judged one by one; columns that already have
    one of the names are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    names = [c for c in docs.columns if c not in (*MEASURES, "failed_rules")]
    rows = docs.select(*names, text.alias("_text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"))
    lines = F.filter(F.split("_text", "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    measured = rows.select(
        *names,
        F.size("_words").cast("long").alias("n_words"),
        (F.length("_text") - F.regexp_count("_text", F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_phrase_words("_words").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("_text", F.lit("!")).cast("long").alias("n_exclamations"),
    )
    failed = sum((F.when(fails(), F.lit(rule_bit(rule))).otherwise(0) for rule, fails in RULES.items()), F.lit(0))
    return measured.withColumn("failed_rules", failed.cast("long"))


def ablation(ledger: DataFrame, policies: Sequence[Policy] = (BASE, STRICT)) -> DataFrame:
    """What each rule of each policy does: ``failed`` documents, those that fail
    ``only`` this rule of the policy, and how many are ``kept`` with and
    ``kept_without`` it.  Documents are counted once by their failure bits; all
    else is worked out on those few counts."""
    patterns = ledger.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("n"))
    rules = [
        F.struct(F.lit(p.name).alias("policy"), F.lit(p.version).alias("version"), F.lit(r).alias("rule"),
                 F.lit(p.mask).cast("long").alias("mask"), F.lit(rule_bit(r)).cast("long").alias("bit"))
        for p in policies for r in p.rules
    ]
    tried = patterns.select("n", F.col("failed_rules").alias("bits"), F.inline(F.array(*rules)))
    within = F.col("bits").bitwiseAND(F.col("mask"))

    def documents(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return tried.groupBy("policy", "version", "rule").agg(
        documents(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failed"),
        documents(within == F.col("bit")).alias("only"),
        documents(within == 0).alias("kept"),
        documents((within == 0) | (within == F.col("bit"))).alias("kept_without"),
    )


def repeated_phrase_words(words: str) -> Column:
    """How many words stand inside a three-word phrase that occurs twice or more.

    Phrases are compared by 64-bit hashes.  Sorting brings equal ones together;
    their positions, in order, then cover three words each, less what the one
    before already covers.
    """

    def phrases(w: Column) -> Column:
        started = F.transform(w, lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)))
        return F.slice(started, 1, F.size(w) - 2)  # the last two words begin no phrase

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _with(placed, lambda s: F.filter(s, lambda x, i: _same(x, F.get(s, i + 1)) | _same(x, F.get(s, F.when(i > 0, i - 1)))))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(
            F.sort_array(F.transform(again, lambda x: x["i"])), start,
            lambda done, i: F.struct(i.alias("last"), (done["words"] + F.least(F.lit(3), i - done["last"])).alias("words")),
            lambda done: done["words"],
        )

    repeats = _with(phrases(F.col(words)), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > 3, repeats).otherwise(0).cast("long")


def _same(x: Column, other: Column) -> Column:
    return F.coalesce(x["h"] == other["h"], F.lit(False))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is worked out once, however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
